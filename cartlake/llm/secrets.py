"""Credential detection and redaction using only Spark SQL expressions, without a shuffle.

Spans from two detectors are combined. Regex patterns match assignments, access keys and long hex
strings. The entropy detector is format-agnostic: it extracts long runs of each character class,
drops those on the allow-list, and scans the rest with a sliding window. A run is flagged as a
secret if the Shannon entropy of any window reaches its class's threshold.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.llm.columns import let, null_to_empty, prefix_sums


@dataclass(frozen=True)
class SecretPattern:
    """A regex rule that reports the full match if `group` has at least `min_chars` characters."""

    kind: str
    regex: str
    group: int = 0
    min_chars: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """An entropy rule for runs of an ASCII `alphabet`, given in regex character class syntax.

    `min_bits` is the entropy threshold in bits per character.
    """

    kind: str
    alphabet: str
    window: int
    min_bits: float

    def __post_init__(self) -> None:
        if not 1 < self.window < 128:
            raise ValueError(f"a window has 2 to 127 characters, not {self.window}")


PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_chars=8,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", "[0-9a-f]{32,}"),
)

# About 95% of random strings one window long reach these thresholds; longer ones all do.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", "0-9A-Fa-f", window=24, min_bits=3.1),
    CharacterClass("entropy_base32", "A-Z2-7", window=24, min_bits=3.65),
    CharacterClass("entropy_base64", "A-Za-z0-9+/_-", window=24, min_bits=4.0),
)

# Candidates containing a match for any of these are ignored, regardless of entropy.
ALLOW_LIST = (
    # Words, numbers and identifiers or paths made of them: snake_case, CamelCase, a/b/2024-05.
    r"^(?:[A-Z]?[a-z]{2,}+|[A-Z]++(?![a-z0-9])|[a-z]?[0-9]*+(?:[/_+-]++|$))++$",
    # UUIDs.
    r"(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}",
    # Placeholders and sequential characters.
    r"(?i)example|placeholder|changeme|redacted|xxxxxx|abcdefgh|01234567",
    # Subresource integrity digests.
    r"^sha(1|256|384|512)-",
)

# Sums of count * log2(count) use fixed-point integers to avoid floating-point drift.
_FIXED_POINT_SCALE = 1 << 32


def _find_matches(text: Column, regex: str) -> Column:
    """Return leftmost non-overlapping matches as `start`, `end` (in code points) and `value`."""

    def to_spans(values: Column) -> Column:
        gaps = F.slice(F.split(text, regex), 1, F.size(values))
        ends = prefix_sums(
            F.zip_with(gaps, values, lambda gap, v: F.length(gap) + F.length(v))
        )
        spans = F.zip_with(
            ends,
            values,
            lambda end, value: F.struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )
        return F.when(F.size(values) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(regex), 0), to_spans)


def max_window_entropy(candidate: Column, window: int) -> Column:
    """Return an ASCII string's maximum sliding-window entropy in bits, or null if it is too short.

    The entropy is log2(w) - sum(c * log2(c)) / w over the character counts c. Adding or removing a
    character changes one count and one term, so the cost per step is independent of window size.
    Counts are stored as a 128-character string, which `overlay` updates with a single copy.
    """
    terms = F.lit(
        [0]
        + [round(c * math.log2(c) * _FIXED_POINT_SCALE) for c in range(1, window + 1)]
    )

    def to_window_events(codes: Column) -> Column:
        """Return signed character codes: positive on entering the window, negative on leaving."""

        def events_at(code: Column, i: Column) -> Column:
            leaving_and_entering = F.array(-F.get(codes, i - window), code)
            return F.when(i < window, F.array(code)).otherwise(leaving_and_entering)

        return F.flatten(F.transform(codes, events_at))

    def apply_event(state: Column, event: Column) -> Column:
        code = F.abs(event)
        delta = F.when(event > 0, 1).otherwise(-1)

        def update_state(count: Column) -> Column:
            total = state.total - terms[count] + terms[count + delta]
            is_full = state.filled + delta == window
            return F.struct(
                F.overlay(state.counts, F.char(count + delta), code, 1).alias("counts"),
                (state.filled + delta).alias("filled"),
                total.alias("total"),
                F.least(state.lowest, F.when(is_full, total)).alias("lowest"),
            )

        return let(F.ascii(F.substring(state.counts, code, 1)), update_state)

    initial_state = F.struct(
        F.repeat(F.char(F.lit(0)), 128).alias("counts"),
        F.lit(0).alias("filled"),
        F.lit(0).cast("bigint").alias("total"),
        F.lit(None).cast("bigint").alias("lowest"),
    )
    codes = F.transform(F.split(candidate, ""), lambda character: F.ascii(character))
    min_total = F.aggregate(
        let(codes, to_window_events), initial_state, apply_event
    ).lowest
    return math.log2(window) - min_total / float(window * _FIXED_POINT_SCALE)


def secret_spans(
    text: Column,
    patterns: Sequence[SecretPattern] = PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> Column:
    """Return detected secrets as an array of `kind`, `start` and `end` (code points, exclusive).

    Spans are sorted by start, then by kind in the order given, patterns first. Spans of different
    kinds may overlap. The allow-list suppresses entropy findings only. Null or empty text has no
    spans.
    """
    text = null_to_empty(text)
    allow_regex = "|".join(f"(?:{regex})" for regex in allow_list) or "(?!)"

    def detect_by_pattern(pattern: SecretPattern) -> Column:
        return F.filter(
            _find_matches(text, pattern.regex),
            lambda match: F.length(
                F.regexp_extract(match.value, pattern.regex, pattern.group)
            )
            >= pattern.min_chars,
        )

    def detect_by_entropy(char_class: CharacterClass) -> Column:
        return F.filter(
            _find_matches(text, f"[{char_class.alphabet}]{{{char_class.window},}}"),
            lambda match: ~match.value.rlike(allow_regex)
            & (
                max_window_entropy(match.value, char_class.window)
                >= char_class.min_bits
            ),
        )

    def to_ranked_spans(matches: Column, rank: int) -> Column:
        return F.transform(
            matches,
            lambda match: F.struct(
                match.start.alias("start"),
                F.lit(rank).alias("rank"),
                match.end.alias("end"),
            ),
        )

    findings = [*map(detect_by_pattern, patterns), *map(detect_by_entropy, classes)]
    kinds = F.lit([detector.kind for detector in (*patterns, *classes)])
    return F.transform(
        F.sort_array(
            F.concat(
                *(
                    to_ranked_spans(matches, rank)
                    for rank, matches in enumerate(findings)
                )
            )
        ),
        lambda s: F.struct(
            kinds[s.rank].alias("kind"), s.start.alias("start"), s.end.alias("end")
        ),
    )


def find_secrets(docs: DataFrame, **detectors) -> DataFrame:
    """Add or replace `secrets` with the `secret_spans` of each full text. All rows are preserved."""
    return docs.withColumn("secrets", secret_spans(F.col("text"), **detectors))


def redact_secrets(
    docs: DataFrame, replacement: str = "[REDACTED]", **detectors
) -> DataFrame:
    """Replace each secret in `text` with `replacement`, merging overlapping spans into one.

    All rows and other columns are preserved. Null texts and texts without secrets are unchanged.
    """
    text = F.col("text")

    def redact_spans(spans: Column, characters: Column, max_ends: Column) -> Column:
        """Rebuild the text with `spans` replaced. `max_ends` is the running maximum of span ends."""

        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(characters, start + 1, end - start), "")

        def build_segment(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            segment = F.concat(slice_text(prev_end, span.start), F.lit(replacement))
            return F.when(span.start >= prev_end, segment)

        suffix = slice_text(F.element_at(max_ends, -1), F.size(characters))
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), suffix)

    def redact_if_needed(spans: Column) -> Column:
        # Array slicing takes constant time, whereas `substring` would scan from the start.
        characters = F.regexp_extract_all(text, F.lit("(?s)."), 0)
        max_ends = prefix_sums(spans.end, F.greatest)
        redacted = let(
            characters,
            lambda chars: let(max_ends, lambda ends: redact_spans(spans, chars, ends)),
        )
        return F.when(F.size(spans) > 0, redacted).otherwise(text)

    return docs.withColumn(
        "text", let(secret_spans(text, **detectors), redact_if_needed)
    )
