"""License detection by k-gram diagonal voting, using only DataFrame operations.

1. Hash every word k-gram in each document and join to the template k-grams.
2. Count a match at document word i and template word j as a vote for diagonal i - j. A verbatim
   copy puts all its votes on one diagonal; insertions and deletions shift subsequent votes.
3. Merge the votes of neighbouring diagonals into each local maximum.
4. Verify each candidate span by its word-level edit distance to the template.

The corpus is scanned once. Only votes are shuffled, pre-aggregated by diagonal.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlake.llm.columns import ngram_words, let, null_to_empty, word_ngrams
from cartlake.llm.license_templates import TEMPLATES, Template
from cartlake.llm.lookups import materialize_lookup
from cartlake.operators.frames import create_literal_df

# Matches runs of digits, lowercase letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Each distinct template word is encoded as one character, starting at this code point, so that
# Spark's `levenshtein` counts word-level edits. Words with no known match are encoded as spaces.
_BASE_CODE_POINT = 0x100
_DOCUMENT_COLUMNS = ["doc_id", "text_hash", "n_words"]


class _KGram(NamedTuple):
    template: int
    offset: int
    words: list[str]
    letters: str


def _tokenize(text: str) -> list[str]:
    lowered = text.translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return re.findall(WORD_PATTERN, lowered)


def _encode_words(words: list[str]) -> str:
    word_to_char = {
        word: chr(_BASE_CODE_POINT + i) for i, word in enumerate(dict.fromkeys(words))
    }
    return "".join(word_to_char[word] for word in words)


def _build_template_kgrams(templates: Sequence[Template], k: int) -> list[_KGram]:
    """Return the k-grams of all templates. A template shorter than k words yields a single gram."""
    grams = []
    for template_id, template in enumerate(templates):
        if not (words := _tokenize(template.text)):
            raise ValueError(f"the template {template.name!r} has no words")
        width = min(k, len(words))
        encoded = _encode_words(words)
        for i in range(len(words) - width + 1):
            grams.append(
                _KGram(template_id, i, words[i : i + width], encoded[i : i + width])
            )
    return grams


def _lookup_by_template(values: list) -> Column:
    return F.get(F.lit(values), "template")


def _count_diagonal_votes(docs: DataFrame, grams: list[_KGram]) -> DataFrame:
    """Collect k-gram matches as `votes`, grouped by document, template and diagonal.

    Rows with a null template keep documents without any matches in the result.
    """
    widths = sorted({len(gram.words) for gram in grams})
    schema = "template int, offset int, words array<string>, letters string"
    template_grams_df = create_literal_df(docs.sparkSession, grams, schema).withColumns(
        {
            "width": F.size("words"),
            "gram_hash": F.xxhash64(*(F.get("words", i) for i in range(widths[-1]))),
        }
    )
    lowered = F.translate(
        null_to_empty("text"), string.ascii_uppercase, string.ascii_lowercase
    )
    hashes = [
        F.struct(
            F.lit(w).alias("own_width"),
            F.xxhash64(*ngram_words("gram", w)).alias("own_hash"),
        )
        for w in widths
    ]
    doc_grams_df = (
        docs.select(
            "doc_id",
            F.xxhash64(null_to_empty("text")).alias("text_hash"),
            F.regexp_extract_all(lowered, F.lit(WORD_PATTERN), 0).alias("words"),
        )
        .select(
            "doc_id",
            "text_hash",
            F.size("words").alias("n_words"),
            word_ngrams(F.col("words"), widths[-1]).alias("grams"),
        )
        .select(*_DOCUMENT_COLUMNS, F.posexplode_outer("grams").alias("place", "gram"))
        .select("*", F.inline(F.array(*hashes)))
    )
    gram_words = F.slice(
        F.array(*ngram_words("gram", widths[-1])), 1, F.col("own_width")
    )
    join_cond = (F.col("own_hash") == F.col("gram_hash")) & (
        gram_words == F.col("words")
    )
    return (
        doc_grams_df.join(
            materialize_lookup(template_grams_df, row_bytes=256), join_cond, "left"
        )
        .where("template IS NOT NULL OR coalesce(place, 0) = 0")
        .groupBy(
            *_DOCUMENT_COLUMNS, "template", F.expr("place - offset").alias("diagonal")
        )
        .agg(F.collect_set(F.struct("place", "offset", "letters")).alias("votes"))
    )


def _merge_neighbours(diagonals: DataFrame, tolerances: list[int]) -> DataFrame:
    """Keep local-maximum diagonals and merge in neighbours' votes within the template tolerance."""
    neighbour_window = (
        Window.partitionBy(*_DOCUMENT_COLUMNS, "template")
        .orderBy("diagonal")
        .rangeBetween(-max(tolerances), max(tolerances))
    )
    candidate = F.struct(F.size("votes").alias("strength"), "diagonal", "votes")
    neighbours = F.filter(
        "nearby",
        lambda other: F.abs(other.diagonal - F.col("diagonal"))
        <= _lookup_by_template(tolerances),
    )
    return (
        diagonals.repartition(*_DOCUMENT_COLUMNS)
        .withColumn("nearby", F.collect_list(candidate).over(neighbour_window))
        .withColumn("nearby", neighbours)
        .where("template IS NULL OR array_max(nearby).diagonal = diagonal")
        .select(
            *_DOCUMENT_COLUMNS,
            "template",
            "diagonal",
            F.flatten("nearby.votes").alias("votes"),
        )
    )


def _verified_span(
    templates: Sequence[Template], encoded_templates: list[str]
) -> Column:
    """Return a merged diagonal's span, or null if it is below the template's `min_similarity`."""

    def find_boundary(direction: int) -> Column:
        """Return the document position of the first (1) or last (-1) matched template k-gram.

        Ties are broken by distance to the diagonal.
        """
        sort_keys = F.transform(
            "votes",
            lambda vote: F.struct(
                vote.offset * direction,
                F.abs(vote.place - vote.offset - F.col("diagonal")),
                vote.place.alias("place"),
            ),
        )
        return F.array_min(sort_keys).place

    def encode_span(bounds: Column) -> Column:
        span_votes = F.filter(
            F.sort_array("votes"), lambda vote: vote.place.between(bounds[0], bounds[1])
        )
        return F.aggregate(
            span_votes,
            F.lit(""),
            lambda acc, vote: F.concat(
                F.rpad(acc, vote.place - bounds[0], " "), vote.letters
            ),
        )

    def score_span(first_word: Column, span: Column) -> Column:
        reference = _lookup_by_template(encoded_templates)
        distance = F.levenshtein(span, reference)
        return F.struct(
            first_word.alias("first_word"),
            F.length(span).alias("n_words"),
            _lookup_by_template([template.name for template in templates]).alias(
                "template"
            ),
            _lookup_by_template([template.label for template in templates]).alias(
                "label"
            ),
            (1 - distance / F.greatest(F.length(span), F.length(reference))).alias(
                "similarity"
            ),
        )

    threshold = _lookup_by_template(
        [float(template.min_similarity) for template in templates]
    )
    bounds = F.array(find_boundary(1), find_boundary(-1))
    scored = let(
        bounds, lambda b: let(encode_span(b), lambda span: score_span(b[0], span))
    )
    verified = let(scored, lambda span: F.when(span.similarity >= threshold, span))
    return F.when(F.isnotnull("template"), verified)


def find_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, k: int = 3
) -> DataFrame:
    """Return one row per document with `doc_id`, `n_words` and license `spans` in text order.

    Each span has `first_word` (zero-based), `n_words`, `template`, `label` and `similarity`.
    Similarity is one minus the word-level edit distance normalized by the longer sequence. Only
    words within a shared k-gram count as equal, so it is a lower bound. Matching ignores ASCII
    case and punctuation.

    Null or empty texts have no words and no spans. Rows are deduplicated on `doc_id` and `text`,
    with null treated as a regular id. Other columns are ignored. When neighbouring diagonals have
    equal vote counts, the later one is kept.
    """
    encoded_templates = [
        _encode_words(_tokenize(template.text)) for template in templates
    ]
    tolerances = [
        int(len(s) * (1 - t.min_similarity))
        for s, t in zip(encoded_templates, templates)
    ]
    merged_df = _merge_neighbours(
        _count_diagonal_votes(docs, _build_template_kgrams(templates, k)), tolerances
    )
    return (
        merged_df.groupBy(*_DOCUMENT_COLUMNS)
        .agg(
            F.sort_array(
                F.collect_set(_verified_span(templates, encoded_templates))
            ).alias("spans")
        )
        .select("doc_id", F.col("n_words").cast("bigint"), "spans")
    )
