"""PII redaction based on disclosure risk, after Sánchez and Batet, "C-sanitized" (2016).

The protected entities are email addresses, IP addresses, card numbers and phone numbers. Masking an entity is not
enough if another term, such as a rare surname, also identifies it. Such terms are found from corpus statistics:

    disclosure(term, entity) = PMI(term; entity) / IC(entity) = log(p(entity | term) / p(entity)) / -log p(entity)

This is the fraction of the entity's information content that the term reveals, and is 1 if the term never occurs
without the entity. Probabilities are relative document frequencies, and a term co-occurs with an entity if both appear
anywhere in the same text. A term at or above the threshold is generalised to a broader term, or removed if the broader
term also discloses too much.

Every candidate pair co-occurs in at least one text by construction, so that text is not evidence of an association. The
estimate of p(entity | term) leaves it out, which means that a term seen only once discloses nothing.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from hashlib import blake2b
from itertools import compress
from secrets import token_bytes

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from branchlens.functions.sql import to_columns, literal
from branchlens.llm.documents import (
    TEXT_OR_EMPTY,
    read_documents,
    row_key,
    join_documents,
    rebatch_by_bytes,
    with_computed_columns,
    replace_text,
)
from branchlens.llm.shuffles import join_salted, get_shuffle_partitions, spill
from branchlens.llm.spans import summarize_spans
from branchlens.operators.joins import union_all
from branchlens.sources.scratch import stage

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "protected", "term")

# The email and IP suffixes are optional so that a long run without one is scanned once, not once per character.
_EMAIL_PATTERN = re.compile(
    r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"
)
_IP_PATTERN = re.compile(r"[0-9]++(\.[0-9]++\.[0-9]++\.[0-9]++)?")
_CARD_PATTERN = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT_PATTERN = re.compile(r"[0-9]")
_TERM_PATTERN = re.compile(r"\w+")

_STEM_LENGTH = 3
_BATCH_BYTES = 1 << 21
_MAX_TERMS_IN_MEMORY = 1 << 19

# A text with more entities than this is a *listing*, such as a staff directory. This threshold does not affect results.
_LISTING = 16

# Blocked Bloom filter with 64-bit cells: the low 24 bits of a form's hash select four bits, the rest select the cell.
_BLOOM_BIT_SHIFTS = (0, 6, 12, 18)
_BLOOM_CELL_SHIFT = 24
_MAX_BLOOM_CELLS = 1 << 22

_CONTENTS_SCHEMA = "entities array<binary>, forms array<long>"
_FINDINGS_SCHEMA = """
    mentions array<struct<start: int, kind: int, end: int>>,
    candidates array<struct<term: long, broader: long, replacement: string>>,
    places array<struct<term: long, start: int, end: int>>"""


@dataclass(frozen=True)
class PrivacyPolicy:
    """Configuration for PII detection and redaction.

    A term is sanitised if its disclosure is at least ``threshold`` after excluding ``discount`` of the documents it
    shares with the entity. ``protected`` lists lowercase words, such as diagnoses, that are also treated as entities.
    ``taxonomy`` maps lowercase terms to broader terms; any other term generalises to its first three letters plus ``*``.
    """

    threshold: float = 0.95
    discount: int = 1
    protected: frozenset[str] = frozenset()
    taxonomy: Mapping[str, str] = field(default_factory=dict)

    def broader(self, term: str) -> str:
        return self.taxonomy.get(term) or f"{term[:_STEM_LENGTH]}*"


def find_base_mentions(text: str) -> Iterator[tuple[str, re.Match, str]]:
    """Yield ``(kind, match, canonical value)`` for each valid address or number. Invalid matches are not rescanned."""
    if "@" in text:
        yield from (
            ("email", match, match[0].lower())
            for match in _EMAIL_PATTERN.finditer(text)
            if match[1]
        )
    if not _DIGIT_PATTERN.search(text):
        return
    for match in _IP_PATTERN.finditer(text):
        octets = [octet.lstrip("0").zfill(3) for octet in match[0].split(".")]
        if match[1] and all(len(octet) == 3 and octet <= "255" for octet in octets):
            yield "ip", match, ".".join(octets)
    for match in _CARD_PATTERN.finditer(text):
        if 12 <= len(
            number := "".join(_DIGIT_PATTERN.findall(match[0]))
        ) <= 19 and _passes_luhn(number):
            yield "card", match, number
    for match in _PHONE_PATTERN.finditer(text):
        if 9 <= len(number := "".join(_DIGIT_PATTERN.findall(match[0]))) <= 15:
            yield "phone", match, number


def _passes_luhn(number: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) << i % 2, 10))
            for i, digit in enumerate(reversed(number))
        )
        % 10
        == 0
    )


def _extract_terms(text: str) -> set[str]:
    return set(map(str.lower, _TERM_PATTERN.findall(text)))


def _extract_forms(text: str, policy: PrivacyPolicy) -> set[str]:
    terms = _extract_terms(text)
    return terms.union(map(policy.broader, terms))


def _keys(forms: Iterable[str], secret: bytes) -> np.ndarray:
    """Return the 64-bit keyed hash of each form. Intermediate tables identify forms only by these hashes."""
    digests = [
        blake2b(secret + form.encode(), digest_size=8).digest() for form in forms
    ]
    return np.frombuffer(b"".join(digests), np.int64)


def _find_mentions(
    text: str, policy: PrivacyPolicy
) -> Iterator[tuple[str, re.Match, str]]:
    yield from find_base_mentions(text)
    if policy.protected:
        for match in _TERM_PATTERN.finditer(text):
            if (term := match[0].lower()) in policy.protected:
                yield "protected", match, term


def _extract_entities_and_forms(
    text: str, policy: PrivacyPolicy, secret: bytes
) -> tuple[list, np.ndarray]:
    """Return the hashes of a text's distinct entities and, if it has any, of its distinct forms."""
    values = {f"{kind}:{value}" for kind, _, value in _find_mentions(text, policy)}
    entities = [
        blake2b(value.encode(), digest_size=12, key=secret).digest() for value in values
    ]
    return entities, _keys(_extract_forms(text, policy) if entities else (), secret)


def _extract_findings(
    text: str, candidate_terms: set[str], policy: PrivacyPolicy, secret: bytes
) -> tuple[list, list, list]:
    """Return a text's entity mentions, the ``candidate_terms`` outside them with their broader terms, and their offsets."""
    mentions = [
        (match.start(), KINDS.index(kind), match.end())
        for kind, match, _ in _find_mentions(text, policy)
    ]
    if not candidate_terms:
        return mentions, [], []
    occurrences = [
        (term, *match.span())
        for match in _TERM_PATTERN.finditer(text)
        if (term := match[0].lower()) in candidate_terms
    ]
    starts, ends = np.array([occurrence[1:] for occurrence in occurrences]).T.copy()
    is_unmasked = np.ones(len(occurrences), bool)
    for start, _, end in mentions:
        is_unmasked[starts.searchsorted(start) : ends.searchsorted(end, "right")] = (
            False
        )
    occurrences = list(compress(occurrences, is_unmasked))
    hashes = {
        term: _keys([term, policy.broader(term)], secret).tolist()
        for term in {occurrence[0] for occurrence in occurrences}
    }
    candidates = [(*hashes[term], policy.broader(term)) for term in hashes]
    return (
        mentions,
        candidates,
        [(hashes[term][0], start, end) for term, start, end in occurrences],
    )


def _scan_texts(
    texts: DataFrame, scan_fn: Callable[[list[str]], list[tuple]], schema: str
) -> DataFrame:
    """Replace the text column with the ``schema`` columns computed by ``scan_fn``, and add a unique ``row`` id."""
    arrow_type = to_arrow_type(StructType.fromDDL(schema))

    def process_batch(batch: pa.Array) -> list[pa.Array]:
        return pa.array(scan_fn(batch.to_pylist()), arrow_type).flatten()

    scanned = with_computed_columns(
        texts, "text", process_batch, schema, _BATCH_BYTES, consume=True
    )
    return scanned.withColumn("row", F.monotonically_increasing_id())


def _count_documents_per_form(
    texts: DataFrame, policy: PrivacyPolicy, secret: bytes
) -> DataFrame:
    """Compute the document frequency of each *form*: a term, or a broader term counted via any term that maps to it."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()

        def flush() -> pa.RecordBatch:
            columns = {
                "form": _keys(counts, secret),
                "count": pa.array(counts.values(), pa.int64()),
            }
            counts.clear()
            return pa.record_batch(columns)

        for batch in rebatch_by_bytes(batches, _BATCH_BYTES):
            for text in batch["text"].to_pylist():
                counts.update(_extract_forms(text, policy))
            if len(counts) > _MAX_TERMS_IN_MEMORY:
                yield flush()
        yield flush()

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "form long, count long"
    )
    return (
        partial_counts.groupBy("form")
        .agg(*to_columns("sum(count) AS with_form"))
        .where(f"with_form > {policy.discount}")
    )


def _group_entities(contents: DataFrame) -> DataFrame:
    """Return the entity groups of each ``row``, each identified by a digest of a set of documents.

    In a regular text, a ``group`` contains the entities that appear in exactly the same documents. In a listing, it
    contains those that appear in the same ``listings``, ignoring other documents, so a directory costs no more than a
    single address. Each group includes the minimum and maximum document frequency of its entities.
    """
    texts = contents.selectExpr("*", f"size(entities) > {_LISTING} AS listing")
    mentions = texts.selectExpr(
        "row", "pieces", "listing", "explode(entities) AS entity"
    )
    digest_sql = "struct(bit_xor(xxhash64(0, row)) {0} AS high, bit_xor(xxhash64(1, row)) {0} AS low)".format
    digest_exprs = (
        f"{digest_sql('')} AS documents",
        f"{digest_sql('FILTER (WHERE listing)')} AS listings",
    )
    entity_stats = mentions.groupBy("entity").agg(
        *to_columns("count(*) AS with_entity", *digest_exprs)
    )
    mentions_with_stats = join_salted(mentions, entity_stats, "entity", salt_by="row")
    groups = mentions_with_stats.groupBy(
        *to_columns(
            "row", "pieces", "IF(listing, listings, documents) AS group", "listings"
        )
    )
    return groups.agg(
        *to_columns("min(with_entity) AS with_entity", "max(with_entity) AS most")
    )


def _find_disclosing_forms(
    contents: DataFrame, form_counts: DataFrame, policy: PrivacyPolicy
) -> DataFrame:
    """Return each ``form`` that discloses an entity, given the distinct ``entities`` and ``forms`` of each ``row``.

    A pair's co-occurrence count is its count in regular texts plus the count of the entity's group in listings. Among
    entities that co-occur with a form only in listings, the rarest has the highest disclosure and represents its group.
    """
    information_content = f"ln({contents.count()}D / with_entity)"

    def disclosure_condition(pair_count: str) -> str:
        conditional_prob = (
            f"({pair_count} - {policy.discount}) / (with_form - {policy.discount})"
        )
        return f"try_divide(ln({conditional_prob}) + {information_content}, {information_content}) >= {literal(float(policy.threshold))}"

    # Salt the form-entity join so that a text with many entities is spread across many tasks.
    num_salts_expr = f"least(1 + size(entities) DIV {_LISTING}, {get_shuffle_partitions(contents)}) AS pieces"
    contents = contents.selectExpr("*", num_salts_expr)
    row_forms = join_salted(
        contents.selectExpr("row", "pieces", "explode(forms) AS form"),
        form_counts,
        "form",
        salt_by="row",
    )
    row_forms = spill(
        row_forms.selectExpr(
            "row", "int(pmod(form, pieces)) AS piece", "form", "with_form"
        ),
        "held",
    )
    groups = _group_entities(contents).selectExpr(
        "*", "explode(sequence(0, pieces - 1)) AS piece"
    )
    # A pair's count is bounded by its lower document frequency. Prune pairs that miss the threshold even at that bound.
    pairs = row_forms.join(groups, ["row", "piece"]).where(
        disclosure_condition("least(most, with_form)")
    )
    pairs = spill(
        pairs.groupBy("group", "listings", "with_entity", "form", "with_form").count(),
        "pairs",
    )
    listing_counts = pairs.where("group = listings").selectExpr(
        "listings", "form", "count AS in_listings"
    )
    combined_counts = pairs.where(
        "group <> listings AND listings.high IS NOT NULL"
    ).join(listing_counts, ["listings", "form"])
    disclosing_dfs = pairs.where(disclosure_condition("count")), combined_counts.where(
        disclosure_condition("count + in_listings")
    )
    return union_all(*disclosing_dfs).select("form").distinct()


def _bloom_filter(forms: DataFrame) -> np.ndarray:
    """Build a Bloom filter over ``form``. False positives increase as it fills, but only affect performance."""
    cells = np.zeros(min(forms.count() // 2 + 1, _MAX_BLOOM_CELLS), np.int64)
    bits_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(form, {shift}) & 63))"
        for shift in _BLOOM_BIT_SHIFTS
    )
    cell_expr = f"shiftrightunsigned(form, {_BLOOM_CELL_SHIFT}) % {len(cells)} AS cell"
    cell_bits = (
        forms.groupBy(F.expr(cell_expr))
        .agg(*to_columns(f"bit_or({bits_expr}) AS bits"))
        .toArrow()
    )
    cells[cell_bits["cell"].to_numpy()] = cell_bits["bits"].to_numpy()
    return cells.view(np.uint64)


def _probe_bloom_filter(terms: set[str], cells: np.ndarray, secret: bytes) -> set[str]:
    """Return the ``terms`` that may be present in the Bloom filter ``cells``."""
    hashes = _keys(terms, secret).view(np.uint64)
    bits = np.bitwise_or.reduce(
        [np.uint64(1) << (hashes >> shift & 63) for shift in _BLOOM_BIT_SHIFTS]
    )
    return set(
        compress(
            terms, cells[(hashes >> _BLOOM_CELL_SHIFT) % len(cells)] & bits == bits
        )
    )


def find_personal_data(
    docs: DataFrame, policy: PrivacyPolicy = PrivacyPolicy()
) -> DataFrame:
    """Return each row's ``row_key``, ``doc_id`` and PII ``spans`` (``kind``, ``start``, ``end``, ``replacement``).

    Spans are sorted by start, then in ``KINDS`` order, and spans of different kinds may overlap. A term that discloses
    an entity is flagged wherever it occurs, even in texts that do not mention the entity. A null or empty text has no
    spans. An entity that appears in every document has no information content, so only its own mentions are flagged.
    Duplicate rows count as separate documents.
    """
    texts = docs.select(
        row_key(docs),
        "doc_id",
        F.expr(f"make_valid_utf8({TEXT_OR_EMPTY})").alias("text"),
    )
    # Staged tables identify entities and terms only by keyed hashes, and the key is discarded after this call.
    secret = token_bytes(16)
    contents = _scan_texts(
        texts.select("text"),
        lambda batch: [
            _extract_entities_and_forms(text, policy, secret) for text in batch
        ],
        _CONTENTS_SCHEMA,
    )
    form_counts = spill(_count_documents_per_form(texts, policy, secret), "forms")
    disclosing_forms = spill(
        _find_disclosing_forms(spill(contents, "contents"), form_counts, policy),
        "disclosing",
    )
    # The Bloom filter only keeps non-disclosing terms out of the shuffle; the join below removes false positives.
    bloom_cells = _bloom_filter(disclosing_forms)

    def scan_batch(batch: list[str]) -> list[tuple]:
        term_sets = list(map(_extract_terms, batch))
        candidate_terms = _probe_bloom_filter(
            set().union(*term_sets), bloom_cells, secret
        )
        return [
            _extract_findings(text, terms & candidate_terms, policy, secret)
            for text, terms in zip(batch, term_sets, strict=True)
        ]

    findings = stage(_scan_texts(texts, scan_batch, _FINDINGS_SCHEMA), "findings")
    candidates = findings.selectExpr("row", "inline(candidates)").selectExpr(
        "*", "explode(array(term, broader)) AS form"
    )
    redactions = join_salted(
        candidates, disclosing_forms, "form", salt_by="row"
    ).groupBy("row", "term", "replacement")
    redactions = redactions.agg(
        *to_columns("any(form = term) AS sanitise", "any(form = broader) AS remove")
    ).where("sanitise")
    term_span_expr = f"struct(start, {KINDS.index('term')} AS kind, end, IF(remove, '', replacement) AS replacement)"
    occurrences = findings.selectExpr("row", "inline(places)").join(
        redactions, ["row", "term"]
    )
    term_spans = occurrences.groupBy("row").agg(
        *to_columns(f"collect_list({term_span_expr}) AS terms")
    )

    kind_name_expr = f"array({', '.join(map(literal, KINDS))})[span.kind]"
    mask_expr = f"'[' || upper({kind_name_expr}) || ']' AS replacement"
    mention_spans_expr = f"transform(mentions, span -> struct(span.start, span.kind, span.end, {mask_expr}))"
    output_span_expr = (
        f"struct({kind_name_expr} AS kind, span.start, span.end, span.replacement)"
    )
    spans_expr = f"transform(sort_array(concat({mention_spans_expr}, coalesce(terms, array()))), span -> {output_span_expr}) AS spans"
    return findings.join(term_spans, "row", "left").selectExpr(
        "row_key", "doc_id", spans_expr
    )


def _redact_spans(text: str | None, spans: list[dict]) -> str | None:
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += text[cursor : span["start"]], span["replacement"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]]) if spans else text


def sanitise(docs: DataFrame, policy: PrivacyPolicy = PrivacyPolicy()) -> DataFrame:
    """Redact the spans found by ``find_personal_data``. Overlapping spans are merged and use the first replacement.

    Null texts stay null. Other columns are unchanged, except that ``n_chars``, if present, is updated to match the text.
    """

    @F.arrow_udf("string")
    def redact_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(_redact_spans, texts.to_pylist(), spans.to_pylist()), pa.string()
        )

    docs_with_spans = join_documents(docs, find_personal_data(docs, policy))
    docs_with_spans = docs_with_spans.withColumn(
        "text", redact_udf(F.make_valid_utf8("row.text"), "spans")
    )
    return replace_text(docs_with_spans, F.col("text"), where=F.size("spans") > 0)


def personal_data_report(spark: SparkSession, source: str) -> DataFrame:
    """Report PII per document: a count for each base kind, a digest of those spans, and all spans as text."""
    return summarize_spans(
        find_personal_data(read_documents(spark, source)), BASE_KINDS
    )
