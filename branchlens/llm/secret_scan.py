"""Regex- and entropy-based secret detection, implemented as a single projection of built-in Spark functions.

Three base patterns match secrets with a recognisable format. In addition, every long run of a single character class is
a candidate. A candidate is flagged if any sliding window outside its allow-listed segments reaches the entropy
threshold for its class.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from math import log2
from string import ascii_letters, ascii_uppercase, digits, hexdigits

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchlens.functions.sql import literal
from branchlens.llm.documents import TEXT_OR_EMPTY, read_documents
from branchlens.llm.spans import summarize_spans

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

# Maps each base kind to its regex and a SQL predicate that matches must also satisfy.
BASE_KINDS = {
    "assign": (
        _ASSIGNMENT_PATTERN,
        f"length(regexp_extract(hit.value, {literal(_ASSIGNMENT_PATTERN)}, 2)) >= 8",
    ),
    "access": (r"AKIA[A-Z0-9]{12,}", "TRUE"),
    "hex": (r"[0-9a-f]{32,}", "TRUE"),
}


@dataclass(frozen=True)
class CharacterClass:
    """A secret alphabet and its entropy threshold, in bits per character over ``window`` characters.

    If ``shortest`` is set, runs of at least that length but shorter than a window are scored as a whole. Their threshold
    is lowered by log2(window / length) to account for their lower maximum entropy.
    """

    name: str
    alphabet: str
    window: int
    min_entropy: float
    shortest: int | None = None

    def __post_init__(self) -> None:
        if (
            not 2 <= self.window <= 127
            or len(set(self.alphabet)) != len(self.alphabet)
            or not self.alphabet
        ):
            raise ValueError(
                f"Class {self.name} needs a window of 2 to 127 and an alphabet without repeats."
            )
        if self.shortest is not None and not 2 <= self.shortest <= self.window:
            raise ValueError(
                f"Class {self.name} needs a shortest run of 2 to {self.window} characters."
            )

    @property
    def candidates(self) -> str:
        """Regex matching maximal runs of the alphabet that are long enough to score."""
        char_pattern = f"[{re.escape(self.alphabet)}]"
        return f"(?<!{char_pattern}){char_pattern}{{{self.shortest or self.window},}}"


# Each threshold is about two standard deviations below the mean entropy of a random window of its class.
CHARACTER_CLASSES = (
    CharacterClass("hex", hexdigits, window=24, min_entropy=3.1),
    CharacterClass("base32", ascii_uppercase + digits, window=20, min_entropy=3.5),
    CharacterClass(
        "base64",
        ascii_letters + digits + "+/_-",
        window=24,
        min_entropy=4.0,
        shortest=20,
    ),
)

# Known high-entropy false positives. Each match is excluded, extended to the nearest "/", "_" or "-" on either side.
ALLOW_LIST = (
    r"^[0-9]+$",  # numbers
    r"^[A-Z_/-]+$",  # uppercase words
    r"^(?:[A-Z]?[a-z]{2,}+|[0-9]*+[_/-]++)++[0-9]*+$",  # words, identifiers and paths
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",  # UUIDs
    r"^sha(?:1|256|384|512)-.*",  # integrity digests
    r"(?i)example|placeholder|changeme|abcdefgh|01234567",  # placeholders and sequential characters
)

# Matches a candidate segment, including its separators, in which an allow-list match was replaced with a newline.
_ALLOWED_SEGMENT_PATTERN = r"(?:^|[/_-]|\G)[^/_\n-]*+\n[^/_-]*+[/_-]?"


def find_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add a ``spans`` column with each secret's ``kind``, ``start``, ``end`` and peak ``entropy`` (null for base kinds).

    Spans are sorted by start, then by kind: base kinds first, then ``entropy_<class>`` in the order of ``classes``.
    Spans of different kinds may overlap. ``allow_list`` contains Java regexes and never suppresses a base kind. A key
    next to an allow-listed segment, as in ``/v1/example/KEY``, is scored on its own. A null or empty text has no spans.
    Rows are scanned independently, so nulls and duplicates in other columns have no effect. An existing ``spans``
    column is replaced.
    """
    span_exprs = []
    for kind, (pattern, predicate) in BASE_KINDS.items():
        span_exprs.append(
            _spans_sql(
                kind,
                len(span_exprs),
                f"filter({_regex_matches_sql(pattern)}, hit -> {predicate})",
                "double(NULL)",
            )
        )
    filtered_value = "hit.value"
    if allow_list:
        marked_value = f"regexp_replace(hit.value, {literal('|'.join(f'(?:{entry})' for entry in allow_list))}, char(10))"
        filtered_value = f"regexp_replace({marked_value}, {literal(_ALLOWED_SEGMENT_PATTERN)}, char(10))"
    for char_class in classes:
        threshold = f"{literal(char_class.min_entropy)} - log2({char_class.window} / least(length(rest), {char_class.window}))"
        peak_or_null = _let_binding_sql(
            "peak",
            max_entropy_sql("rest", char_class),
            f"IF(peak >= {threshold}, peak, NULL)",
        )
        remaining_runs = (
            f"regexp_extract_all({filtered_value}, {literal(char_class.candidates)}, 0)"
        )
        entropy = f"array_max(transform({remaining_runs}, rest -> {peak_or_null}))"
        scored_spans = _spans_sql(
            f"entropy_{char_class.name}",
            len(span_exprs),
            _regex_matches_sql(char_class.candidates),
            entropy,
        )
        span_exprs.append(f"filter({scored_spans}, span -> span.entropy IS NOT NULL)")
    sorted_spans = f"sort_array(concat({', '.join(span_exprs)}))"
    fields = "'kind', span.kind, 'start', span.start, 'end', span.end, 'entropy', span.entropy"
    return docs.withColumn(
        "spans", F.expr(f"transform({sorted_spans}, span -> named_struct({fields}))")
    )


def max_entropy_sql(candidate: str, char_class: CharacterClass) -> str:
    """Build SQL for the maximum Shannon entropy, in bits per character, over all sliding windows of ``candidate``.

    A window of w characters has entropy log2(w) - mass / w, where mass is the sum of n * log2(n) over its character
    counts. As the window slides, each *event* adds or removes one character, updating one count and one term of the
    sum. Counts are stored as the code points of a string, which is much faster to update than an array.
    A candidate shorter than the window is scored as a whole.
    """
    window = char_class.window
    mass_lookup = f"array({', '.join(literal(count * log2(max(count, 1))) for count in range(window + 1))})"
    # An event is a character's position in the alphabet, negated on removal. Removals start once the window is full.
    char_indices = f"transform(regexp_extract_all({candidate}, '(?s).', 0), c -> instr({literal(char_class.alphabet)}, c))"
    step_events = (
        f"IF(at < {window}, array(entering), array(-places[at - {window}], entering))"
    )
    old_count = "ascii(substr(seen.counts, abs(event), 1))"
    new_count = f"{old_count} + IF(event < 0, -1, 1)"
    min_mass = f"""
        aggregate(
            {_let_binding_sql("places", char_indices, f"flatten(transform(places, (entering, at) -> {step_events}))")},
            named_struct('counts', repeat(char(0), {len(char_class.alphabet)}), 'mass', 0D, 'lowest', double('inf')),
            (seen, event) -> named_struct(
                'counts', overlay(seen.counts, char({new_count}), abs(event)),
                'mass', seen.mass + {mass_lookup}[{new_count}] - {mass_lookup}[{old_count}],
                'lowest', IF(event < 0, least(seen.lowest, seen.mass), seen.lowest)),
            seen -> least(seen.lowest, seen.mass))"""
    width = f"least(length({candidate}), {window})"
    return f"round(log2({width}) - {min_mass} / {width}, 6)"


def _regex_matches_sql(pattern: str) -> str:
    """Build SQL for the leftmost non-overlapping matches in the text, each with its ``value`` and ``end`` offset.

    Spark's regex functions do not return match offsets, so they are computed as prefix sums of match and gap lengths.
    """
    offset_deltas = "transform(hits, (hit, at) -> length(gaps[at]) + length(hit))"
    end_offsets = _prefix_sums_sql(
        _let_binding_sql(
            "gaps", f"split({TEXT_OR_EMPTY}, {literal(pattern)})", offset_deltas
        ),
        "size(hits)",
    )
    matches_with_offsets = f"zip_with(hits, {end_offsets}, (hit, stop) -> named_struct('value', hit, 'end', stop))"
    matches = f"regexp_extract_all({TEXT_OR_EMPTY}, {literal(pattern)}, 0)"
    return _let_binding_sql(
        "hits", matches, f"IF(size(hits) > 0, {matches_with_offsets}, array())"
    )


def _prefix_sums_sql(values: str, count: str) -> str:
    """Build SQL for an array's prefix sums by recursive doubling, since appending one at a time would be quadratic."""
    scan_step = "transform(sums, (total, at) -> total + coalesce(get(sums, at - shiftleft(1, pass)), 0))"
    return f"aggregate(sequence(0, int(log2({count}))), {values}, (sums, pass) -> {scan_step})"


def _spans_sql(kind: str, rank: int, matches: str, entropy: str) -> str:
    sort_fields = (
        f"'start', hit.end - length(hit.value), 'rank', {rank}, 'end', hit.end"
    )
    return f"transform({matches}, hit -> named_struct({sort_fields}, 'kind', {literal(kind)}, 'entropy', {entropy}))"


def _let_binding_sql(name: str, value: str, body: str) -> str:
    """Build SQL for ``body`` with ``name`` bound to ``value``, which Spark would otherwise recompute per use in a lambda."""
    return f"transform(array({value}), {name} -> {body})[0]"


def secret_report(spark: SparkSession, source: str) -> DataFrame:
    """Report secrets per document: a count for each base kind, a digest of those spans, and all spans as text."""
    return summarize_spans(
        find_secrets(read_documents(spark, source)), list(BASE_KINDS)
    )
