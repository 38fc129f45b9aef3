"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

_SYLLABLES = "ba de fi go hu ja ke li mo nu pé qua ro si tü".split()


def table(texts, ids=None, sources=None):
    ids = range(len(texts)) if ids is None else ids
    lengths = [None if text is None else len(text) for text in texts]
    return pa.table(
        [list(ids), texts, sources or ["web"] * len(texts), lengths], schema=SCHEMA
    )


def make_docs_df(spark, texts, ids=None, sources=None):
    """Create a documents DataFrame from ``texts``, numbered from 0 unless ``ids`` are given."""
    return spark.createDataFrame(table(texts, ids, sources))


def prose(seed, words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(words)
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def read_texts(folder):
    """Return the text of each document in ``folder``, keyed by ``doc_id``."""
    docs = pq.read_table(f"{folder}/documents.parquet").to_pydict()
    return {
        doc_id: text or ""
        for doc_id, text in zip(docs["doc_id"], docs["text"], strict=True)
    }


def connect_corpus_duckdb(folder):
    """Open an in-process DuckDB connection with the documents and labels in ``folder`` registered as views."""
    connection = duckdb.connect()
    for name in ("documents", "labels"):
        connection.register(name, pq.read_table(f"{folder}/{name}.parquet"))
    return connection


def run_reference_sql(sql, folder):
    """Run ``sql`` in DuckDB against the corpus in ``folder`` and return the rows keyed by ``doc_id``."""
    return {
        row["doc_id"]: row
        for row in connect_corpus_duckdb(folder).sql(sql).to_arrow_table().to_pylist()
    }


def extract_span_texts(text, spans):
    """Return a ``(kind, substring)`` pair for each span."""
    return [(span["kind"], text[span["start"] : span["end"]]) for span in spans]
