"""Column expressions shared by the native Spark SQL operators."""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def text_digest(text: Column | str) -> Column:
    """Return the text's SHA-256 hash truncated to 128 bits, treating null as an empty string."""
    return F.unhex(F.substring(F.sha2(null_to_empty(text), 256), 1, 32))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once; Spark lambdas do not reuse subexpressions."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_sums(
    values: Column, add: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute inclusive prefix sums in O(n log n), avoiding the O(n^2) cost of appending."""

    def scan_step(sums: Column, exponent: Column) -> Column:
        offset = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            sums,
            lambda x, i: F.when(i < offset, x).otherwise(
                add(F.get(sums, i - offset), x)
            ),
        )

    def scan(array: Column) -> Column:
        max_exponent = F.floor(F.log2(F.greatest(F.size(array), F.lit(1)))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), max_exponent), array, scan_step)

    return let(values, scan)


def word_ngrams(words: Column, n: int) -> Column:
    """Return the n-gram starting at each word as a struct of `w0`, `w1`, ..., padded with nulls.

    `words` should be a plain column reference, as it is evaluated `n` times.
    """
    shifted = (
        F.slice(words, 1 + offset, F.size(words)).alias(f"w{offset}")
        for offset in range(n)
    )
    return F.arrays_zip(*shifted)


def ngram_words(ngram_column: str, n: int) -> list[Column]:
    """Return the first `n` words of an exploded element of `word_ngrams`."""
    return [F.col(f"{ngram_column}.w{offset}") for offset in range(n)]
