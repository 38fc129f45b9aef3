import random
import re
from collections import defaultdict
from hashlib import sha256
from unittest.mock import patch

from branchlens.llm import exact_copies
from branchlens.llm.exact_copies import (
    ContentHashTable,
    drop_exact_duplicates,
    exact_copy_report,
    group_exact_copies,
)
from branchlens.statements import statement
from tests.llm.corpus import make_docs_df, prose, run_reference_sql
from tests.support import to_multiset, index_by


def test_report_matches_reference_sql(spark, sample_tables):
    expected = run_reference_sql(statement("exact_copy_report"), sample_tables)
    assert index_by("doc_id", exact_copy_report(spark, sample_tables)) == expected


def test_hash_collisions_do_not_merge_distinct_contents():
    table = ContentHashTable(hash_of=lambda content: 7)
    for record in range(60):
        table.add((record,), 100 - record, record, 1, b"text %d" % (record % 20))
    assert [group.totals for group in table.groups] == [
        (60 - first, first + 40, 3) for first in range(20)
    ]


def test_oversized_and_skewed_buckets_are_repartitioned(as_if_large):
    long_text = prose(0, 5000)
    texts = (
        [prose(seed % 150, 30) for seed in range(300)]
        + ["a flood"] * 400
        + [long_text, long_text, long_text + "!"]
    )
    random.Random(1).shuffle(texts)
    with patch.object(
        exact_copies, "_resolve", wraps=exact_copies._resolve
    ) as resolve_spy:
        rows = index_by(
            "doc_id",
            group_exact_copies(make_docs_df(as_if_large, texts), table_bytes=4096).drop(
                "row_key"
            ),
        )

    assert resolve_spy.call_count > 1
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[sha256(text.encode()).hexdigest()].append(doc_id)
    expected = {
        doc_id: [doc_id, ids[0], len(ids), doc_id == ids[0], digest]
        for digest, ids in groups.items()
        for doc_id in ids
    }
    assert {doc_id: list(row.values()) for doc_id, row in rows.items()} == expected


def test_normalization_only_collapses_ascii_whitespace(spark):
    texts = [
        "a b",
        "a \t\r\n\x0b\x0c b",
        "a\nb",
        "a  b",
        "a\xa0b",
        "A b",
        " a b",
        "\n\na b",
        "a b ",
    ]
    texts += [None, "", " ", "\t"]
    rows = index_by("doc_id", group_exact_copies(make_docs_df(spark, texts)))
    assert [rows[doc_id]["keep_id"] for doc_id in range(len(texts))] == [
        0,
        0,
        0,
        0,
        4,
        5,
        6,
        6,
        8,
        9,
        9,
        11,
        11,
    ]
    for doc_id, text in enumerate(texts):
        assert (
            rows[doc_id]["text_sha256"]
            == sha256(re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()).hexdigest()
        )


def test_dedup_keeps_one_row_per_text_with_duplicate_or_null_ids(spark):
    docs = make_docs_df(
        spark, ["a", "a", "b", "c", "c", "d", "d"], ids=[1, 1, 1, None, 9, None, None]
    )
    deduped_df = drop_exact_duplicates(docs).select("doc_id", "text")
    assert to_multiset(deduped_df) == {
        (1, "a"): 1,
        (1, "b"): 1,
        (9, "c"): 1,
        (None, "d"): 1,
    }
