from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from branchlens.llm.byte_pairs import read_ranks
from tests.llm.corpus import prose, table, split_words
from tests.llm.test_toxicity import make_toxic_text
from tests.support import to_records


def test_pipeline_applies_all_stages_end_to_end(spark, tmp_path):
    clean_texts = [prose(doc_id, 70) for doc_id in range(100)]
    exact_duplicate = clean_texts[0].replace(" ", "\n ")
    near_duplicate = clean_texts[2].replace("a", "A")
    texts = [
        *clean_texts,
        *(make_toxic_text(doc_id) for doc_id in range(100, 200)),
        exact_duplicate,
        near_duplicate,
    ]
    pq.write_table(
        table(texts, sources=["ab"[doc_id % 2] for doc_id in range(len(texts))]),
        tmp_path / "documents.parquet",
    )
    labelled_ids = range(10, 190)
    labels = pa.table(
        {
            "doc_id": labelled_ids,
            "toxic": [int(doc_id >= 100) for doc_id in labelled_ids],
        }
    )
    pq.write_table(labels, tmp_path / "labels.parquet")

    rows = to_records(corpus_pipeline.run(spark, str(tmp_path)))
    vocabulary = list(read_ranks())
    word_counts = Counter()
    for row in rows:
        text = b"".join(vocabulary[token_id] for token_id in row["ids"]).decode()
        assert (
            row["round_trip"]
            and row["n_tokens"] == len(row["ids"])
            and clean_texts[row["doc_id"]].startswith(text)
        )
        word_counts[row["source"]] += len(split_words(text))
    assert word_counts == {"a": 5000, "b": 2000}
    assert {row["doc_id"] for row in rows if row["source"] == "a"} == set(
        range(0, 100, 2)
    )
