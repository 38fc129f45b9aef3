import random
import re
from collections import Counter
from hashlib import sha256
from math import log2

import pytest

from branchlens.llm.secret_scan import (
    CHARACTER_CLASSES,
    CharacterClass,
    find_secrets,
    secret_report,
)
from tests.llm.corpus import extract_span_texts, make_docs_df, read_texts
from tests.support import index_by

# All keys, tokens and passwords in this file are synthetic test data.
RANDOM_KEY = "q7Zr4LxV0bN9tKe2WmYs8HdJ1uPc5GfA"

REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}


def reference_spans(text):
    matches = [
        (kind, match)
        for kind, (pattern, _, _) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    spans = [
        (kind, *match.span())
        for kind, match in matches
        if len(match[REFERENCE_PATTERNS[kind][1]]) >= REFERENCE_PATTERNS[kind][2]
    ]
    return sorted(spans, key=lambda span: span[1])


def entropy(window):
    return -sum(
        count / len(window) * log2(count / len(window))
        for count in Counter(window).values()
    )


def scan(spark, texts, **options):
    rows = index_by("doc_id", find_secrets(make_docs_df(spark, texts), **options))
    return [rows[doc_id]["spans"] for doc_id in range(len(texts))]


def test_base_spans_match_reference_patterns(spark):
    fragments = ["token", "SECRET", "Api_Key", "apikey", "=", ": ", '"', " "]
    fragments += ["AKIA", "Q7ZR4L", "0a1b2c3d4e5f6789", "🙂", "é\n"]
    rng = random.Random(5)
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(400)]
    texts += [
        "token=secret: abcdefghij",
        "toKen=abcdefghij",
        "🙂 token=12345678 " * 3000,
    ]
    actual = [
        [(span["kind"], span["start"], span["end"]) for span in spans]
        for spans in scan(spark, texts, classes=())
    ]
    assert actual == [reference_spans(text) for text in texts]


def test_incremental_entropy_matches_brute_force(spark):
    char_class = CharacterClass("any", "abcd-]\\", window=6, min_entropy=0)
    rng = random.Random(2)
    texts = [
        "".join(
            rng.choices(
                char_class.alphabet, [9, 3, 1, 1, 1, 1, 1], k=rng.randint(6, 30)
            )
        )
        for _ in range(200)
    ]
    texts += ["aaaaaa", "abcd-]", "aaaaaaaabcd-]", "abcd-]aaaaaaa"]
    for text, (span,) in zip(
        texts, scan(spark, texts, classes=[char_class], allow_list=()), strict=True
    ):
        windows = (text[start : start + 6] for start in range(len(text) - 5))
        assert span["entropy"] == pytest.approx(max(map(entropy, windows)), abs=1e-6)


def test_high_recall_on_random_keys_of_each_character_class(spark):
    rng = random.Random(4)
    keys = [
        (char_class, "".join(rng.choices(char_class.alphabet, k=40)))
        for char_class in CHARACTER_CLASSES
        for _ in range(100)
    ]
    results = scan(spark, [f"use {key} here" for _, key in keys])
    hits = Counter(
        c.name
        for (c, _), spans in zip(keys, results)
        for span in spans
        if span["kind"].endswith(c.name)
    )
    assert len(hits) == 3 and min(hits.values()) >= 97


def test_high_recall_on_mixed_case_keys_of_20_to_32_characters(spark):
    rng, lengths = random.Random(6), range(20, 33)
    keys = [
        "".join(rng.choices(CHARACTER_CLASSES[-1].alphabet, k=length))
        for length in lengths
        for _ in range(300)
    ]
    results = zip(keys, scan(spark, [f"use {key}== here" for key in keys]))
    hits = [
        (key, span)
        for key, spans in results
        for span in spans
        if span["kind"] == "entropy_base64"
    ]
    hits_by_length = Counter(len(key) for key, _ in hits)
    assert min(hits_by_length[length] for length in lengths) >= 0.93 * 300
    assert all(
        span["entropy"] == pytest.approx(entropy(key), abs=1e-6)
        for key, span in hits
        if len(key) <= 24
    )


def test_ignores_short_non_random_strings(spark):
    non_secrets = [
        "QuickBrownFoxJumpsOver",
        "internationalisation",
        "aB3" * 7,
        "src/main/java/Widget",
    ]
    assert scan(spark, non_secrets) == [[]] * len(non_secrets)


def test_detects_key_inside_low_entropy_padding(spark):
    padded = "x" * 300 + RANDOM_KEY + "x" * 300
    assert entropy(padded) < 1
    assert extract_span_texts(padded, *scan(spark, [padded])) == [
        ("entropy_base64", padded)
    ]


def test_allow_list_suppresses_only_entropy_findings(spark):
    non_secrets = [
        "3f2a9c41-7be0-4d58-a6c3-19e8f07b52d4",
        "QuickBrownFoxJumpsOverTheLazyDog",
        "src/main/java/org/quickly/JumboWidgetFactory",
        "314159265358979323846264338327",
        f"sha256-{RANDOM_KEY}",
        f"{RANDOM_KEY}EXAMPLE",
        "Aa_" * 50_000,
    ]
    assert scan(spark, non_secrets) == [[]] * len(non_secrets)
    text = f"token={RANDOM_KEY}"
    assert extract_span_texts(text, *scan(spark, [text])) == [
        ("assign", text),
        ("entropy_base64", RANDOM_KEY),
    ]
    assert extract_span_texts(text, *scan(spark, [text], allow_list=["^q7Z"])) == [
        ("assign", text)
    ]


def test_adjacent_allow_listed_word_does_not_affect_key_detection(spark):
    rng = random.Random(8)
    keys = [
        "".join(rng.choices(CHARACTER_CLASSES[-1].alphabet, k=rng.randint(20, 40)))
        for _ in range(100)
    ]
    templates = [
        "{}",
        "/v1/example/{}",
        "acct-0123456789-{}",
        "{}_changeme",
        "my-examples/placeholder/{}/example",
    ]
    results = scan(
        spark, [template.format(key) for template in templates for key in keys]
    )
    entropies = [
        [span["entropy"] for span in spans if span["kind"] == "entropy_base64"]
        for spans in results
    ]
    assert (
        entropies == entropies[:100] * len(templates)
        and sum(map(len, entropies[:100])) >= 95
    )


def test_report_matches_reference_without_shuffles_or_python_udfs(
    spark, sample_tables, capsys
):
    report_df = secret_report(spark, sample_tables)
    rows = index_by("doc_id", report_df)
    for doc_id, text in read_texts(sample_tables).items():
        expected_spans = [
            f"{kind}:{start}:{end}" for kind, start, end in reference_spans(text)
        ]
        assert (
            rows[doc_id]["base_sha256"]
            == sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert set(expected_spans) <= set(rows[doc_id]["spans"].split(",")) and (
            expected_spans or not rows[doc_id]["spans"]
        )
    report_df.explain()
    assert not re.search("Exchange|Python|Arrow", capsys.readouterr().out)
