import random
import re
from collections import Counter
from hashlib import sha256
from math import log

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from branchlens.llm.personal_data import (
    BASE_KINDS,
    PrivacyPolicy,
    find_base_mentions,
    find_personal_data,
    personal_data_report,
    sanitise,
)
from tests.llm.corpus import extract_span_texts, make_docs_df, read_texts
from tests.support import index_by

# All names, addresses and numbers in this file are synthetic test data.


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    digits = extract_digits(text)[::-1]
    return (
        12 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(2 * d - 9 * (d > 4) for d in digits[1::2])) % 10
        == 0
    )


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_mentions(text):
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


TEXT_FRAGMENTS = [
    "a",
    "_",
    "@",
    ".",
    "b.c",
    "+",
    " ",
    "-",
    "(",
    "0",
    "1",
    "255",
    "256",
    "1.2.",
    "5551",
    "é",
]
TEXT_FRAGMENTS.append("4111 1111 1111 1111")


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
@settings(max_examples=1000, deadline=None, database=None)
def test_base_mentions_match_reference_patterns(text):
    assert [
        (kind, *match.span()) for kind, match, _ in find_base_mentions(text)
    ] == reference_mentions(text)


@pytest.mark.parametrize(
    "unit", ["a", "1", "1 ", "+1 ", "a@", "1" * 5000 + "."], ids=len
)
def test_long_near_matches_yield_no_mentions(unit):
    assert list(find_base_mentions(unit * (500_000 // len(unit)) + " @")) == []


def test_disclosing_term_is_generalised_or_removed_if_generalisation_also_discloses(
    as_if_large,
):
    texts = [
        "Write to Marlowe or Zygmunt at mz@example.org in Zurich. Marlowe is in.",
        "Write to the market or ask at the desk in Geneva. It is an example org.",
        "The marble is in the market.",
        None,
    ]
    policy = PrivacyPolicy(
        discount=0, taxonomy={"zurich": "[city]", "geneva": "[city]"}
    )
    rows = index_by("doc_id", sanitise(make_docs_df(as_if_large, texts), policy))
    expected = ["Write to mar* or  at [EMAIL] in [city]. mar* is in.", *texts[1:]]
    assert [rows[doc_id]["text"] for doc_id in range(4)] == expected
    assert rows[0]["n_chars"] == len(expected[0])


def test_overlapping_spans_are_redacted_together(spark):
    texts = ["🙂 call +1 555 010 0000 or 10.0.0.1@example.org now", "call or now"]
    assert (
        index_by("doc_id", sanitise(make_docs_df(spark, texts)))[0]["text"]
        == "🙂 call [PHONE] or [EMAIL] now"
    )


def test_flags_terms_that_reach_disclosure_threshold(as_if_large):
    rng = random.Random(3)
    protected = {"asthma", "gout"}
    vocabulary = [f"w{i}" for i in range(40)] + sorted(protected)
    corpus = [rng.choices(vocabulary, k=rng.randint(1, 8)) for _ in range(150)]
    policy = PrivacyPolicy(threshold=0.1, protected=frozenset(protected))

    def discloses(term, entity):
        cooccurrences = sum(term in doc and entity in doc for doc in corpus)
        prior = sum(entity in doc for doc in corpus) / len(corpus)
        term_doc_count = sum(term in doc for doc in corpus)
        return (
            cooccurrences >= 2
            and log((cooccurrences - 1) / (term_doc_count - 1) / prior) / -log(prior)
            >= 0.1
        )

    rows = index_by(
        "doc_id",
        find_personal_data(
            make_docs_df(as_if_large, [" ".join(doc) for doc in corpus]), policy
        ),
    )
    assert any(span["kind"] == "term" for row in rows.values() for span in row["spans"])
    for doc_id, doc in enumerate(corpus):
        disclosing_terms = {
            term for entity in protected for term in doc if discloses(term, entity)
        }
        expected = [
            ("protected" if word in protected else "term", word)
            for word in doc
            if word in protected | disclosing_terms
        ]
        assert extract_span_texts(" ".join(doc), rows[doc_id]["spans"]) == expected


def find_terms(spark, texts):
    rows = index_by("doc_id", find_personal_data(make_docs_df(spark, texts)))
    spans_per_doc = [
        extract_span_texts(text, rows[doc_id]["spans"])
        for doc_id, text in enumerate(texts)
    ]
    return [[word for kind, word in spans if kind == "term"] for spans in spans_per_doc]


@pytest.mark.parametrize("listing", [1, 16])
def test_default_policy_matches_brute_force_cooccurrence_counts(
    as_if_large, monkeypatch, listing
):
    monkeypatch.setattr("branchlens.llm.personal_data._LISTING", listing)
    rng, corpus = random.Random(4), []
    for _ in range(300):
        people = rng.sample(range(80), rng.choices([0, 1, 2, 30], [20, 20, 4, 1])[0])
        names = {f"name{person}" for person in people if rng.random() < 0.8} | {
            f"name{rng.randrange(150)}"
        }
        corpus.append(({f"+155501000{person:02}" for person in people}, names))

    def discloses(name):
        phone_sets = [phones for phones, names in corpus if name in names]
        cooccurrences = Counter(phone for phones in phone_sets for phone in phones)
        counts_and_priors = [
            (n, sum(phone in phones for phones, _ in corpus) / 300)
            for phone, n in cooccurrences.items()
        ]
        return any(
            n > 1 and log((n - 1) / (len(phone_sets) - 1) / prior) / -log(prior) >= 0.95
            for n, prior in counts_and_priors
        )

    disclosing_terms = set(
        filter(discloses, (f"name{person}" for person in range(150)))
    )
    texts = [", ".join([*phones, *sorted(names)]) for phones, names in corpus]
    assert find_terms(as_if_large, texts) == [
        sorted(names & disclosing_terms) for _, names in corpus
    ]
    assert 0 < len(disclosing_terms) < 80


def test_flags_contact_directory_names_but_not_singleton_words(spark):
    people = range(20_000)
    letters = [
        f"Dear name{person}, about oddity{person}: write to box{person}@example.org"
        for person in people
    ]
    directory = " ".join(f"name{person} box{person}@example.org" for person in people)
    names = [f"name{person}" for person in people]
    assert find_terms(spark, [*letters, directory, f"Re {directory}"]) == [
        *([name] for name in names),
        names,
        names,
    ]


def test_staged_tables_contain_no_plaintext_pii(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    texts = ["Quillon pays with 4111111111111111, call +15550100000"] * 2 + [
        "pays with call"
    ] * 9
    assert find_terms(session, texts)[0] == ["Quillon"]
    staged_data = str(
        [pq.read_table(file).to_pylist() for file in tmp_path.rglob("*.parquet")]
    )
    assert "with_form" in staged_data and not re.search(
        "(?i)quillon|4111111111111111|15550100000", staged_data
    )


def test_cooccurrence_ignores_distance_between_term_and_entity(as_if_large):
    body = "thank you for the letter " * 20
    letters = [
        f"Quillon Ybarra {body} qy@example.org",
        f"Quillon {body} Ybarra qy@example.org",
    ] * 5
    assert (
        find_terms(as_if_large, letters + [body] * 40)
        == [["Quillon", "Ybarra"]] * 10 + [[]] * 40
    )


@pytest.mark.parametrize("filter_is_full", [False, True])
def test_disclosing_term_is_flagged_in_every_document_containing_it(
    as_if_large, monkeypatch, filter_is_full
):
    if filter_is_full:
        monkeypatch.setattr(
            "branchlens.llm.personal_data._bloom_filter",
            lambda forms: ~np.zeros(1, np.uint64),
        )
    body = "thank you for the letter " * 5
    texts = ["Quillón qy@example.org"] * 40 + [
        f"Quillón {body} qy@example.org",
        "Quillón 10.0.0.1",
        f"{body} Quillón",
    ]
    assert (
        find_terms(as_if_large, texts + [body] * 400) == [["Quillón"]] * 43 + [[]] * 400
    )


def test_flags_every_name_in_long_address_list(as_if_large):
    names = [f"name{i}" for i in range(10_000)]
    address_list = " ".join(names + [f"box{i}@example.org" for i in range(10_000)])
    assert find_terms(as_if_large, [address_list, address_list, "another text"]) == [
        names,
        names,
        [],
    ]


def test_report_preserves_base_spans_and_does_not_flag_clean_documents(
    spark, sample_tables
):
    rows = index_by("doc_id", personal_data_report(spark, sample_tables))
    for doc_id, text in read_texts(sample_tables).items():
        base_spans = sorted(reference_mentions(text), key=lambda span: span[1])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in base_spans
        )
        assert (
            rows[doc_id]["base_sha256"] == sha256(serialized_spans.encode()).hexdigest()
        )
        assert [rows[doc_id][f"n_{kind}"] for kind in BASE_KINDS] == [
            serialized_spans.count(kind) for kind in BASE_KINDS
        ]
        assert (
            re.sub(r"term:\d+:\d+,?", "", rows[doc_id]["spans"]).rstrip(",")
            == serialized_spans
        )
        assert base_spans or not rows[doc_id]["spans"]
