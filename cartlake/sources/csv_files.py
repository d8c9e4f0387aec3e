"""Read CSV files in parallel as numbered records, even when quoted fields contain newlines.

Spark's `multiLine` mode reads each file in one task, and an unclosed quote consumes the records
after it. This module reads file splits line by line instead. Only a line with an odd number of
quotes can start or end a multiline record. A line that opens a field is merged with any number of
following lines if the next odd-quote line closes the field and no line in between has an unescaped
quote. Every other line becomes a single-line record without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.functions.csv_fields import (
    closes_quoted_field,
    opens_quoted_field,
    continues_quoted_field,
)
from cartlake.operators.frames import create_empty_df
from cartlake.operators.joins import broadcast_if_small
from cartlake.operators.sequences import (
    ChunkedWindow,
    preceding_max,
    running_row_number,
    previous_row,
    running_total,
    with_running_aggregates,
)
from cartlake.scratch import materialize
from cartlake.sources.files import HadoopFileSystem

_LINE_KEY = ["file_name", "line_no"]
# One character per byte, so string functions preserve multibyte characters split across blocks.
_SINGLE_BYTE_ENCODING = "ISO-8859-1"


def read_csv_records(
    spark: SparkSession, path: str, consecutive: bool = True
) -> DataFrame:
    """Read UTF-8 CSV files into `file_name`, `record_no` (1 is the header) and `record_text`.

    If `consecutive` is false, each record is numbered by its first line, which avoids a sort.
    """
    if not HadoopFileSystem(spark, path).matching(path):
        return create_empty_df(
            spark, "file_name string, record_no bigint, record_text string"
        )
    return _lines_to_records(_read_numbered_lines(spark, path), consecutive)


def blocks_to_records(blocks: DataFrame, consecutive: bool = True) -> DataFrame:
    """Like `read_csv_records`, for blocks (`file_id`, `block_no`, `content`) split at any byte."""
    return _lines_to_records(_blocks_to_lines(blocks), consecutive)


def _read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines and number them from per-split line counts, so only the splits need sorting."""
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("row"),
        F.col("value").alias("text"),
    )
    lines = materialize(lines)
    split_key = ["file_name", "split"]
    split_sizes = materialize(
        lines.groupBy(split_key).agg(
            F.count("*").alias("n"), F.max("row").alias("last")
        )
    )
    split_offsets = with_running_aggregates(
        split_sizes, ["file_name"], ["split"], end=running_total("n")
    )
    lines_with_offsets = lines.join(broadcast_if_small(split_offsets), split_key)
    return lines_with_offsets.selectExpr(
        "file_name", "end - (last - row) AS line_no", "text"
    )


def _blocks_to_lines(blocks: DataFrame) -> DataFrame:
    """Reassemble lines from blocks, shuffling only the first and last fragment of each block."""
    block_key = ["file_name", "block_no"]
    split_blocks = blocks.select(
        F.col("file_id").cast("string").alias("file_name"),
        "block_no",
        F.split(F.decode("content", _SINGLE_BYTE_ENCODING), "\n").alias("pieces"),
    )
    newline_counts = materialize(
        split_blocks.select(*block_key, (F.size("pieces") - 1).alias("breaks"))
    )
    block_offsets = with_running_aggregates(
        newline_counts, ["file_name"], ["block_no"], end=running_total("breaks")
    )
    fragments = (
        split_blocks.join(broadcast_if_small(block_offsets), block_key)
        .select(
            *block_key, "breaks", "end", F.posexplode("pieces").alias("nth", "text")
        )
        .withColumn("line_no", F.expr("end - breaks + nth + 1"))
    )
    is_complete_line = F.expr("nth > 0 AND nth < breaks")
    reassembled_lines = (
        fragments.where(~is_complete_line)
        .groupBy(_LINE_KEY)
        .agg(
            F.expr(
                "array_join(sort_array(collect_list(struct(block_no, text))).text, '') AS text"
            ),
            F.expr("any(nth < breaks) AS is_ended"),
        )
        .where("is_ended OR text != ''")
    )
    utf8_columns = [
        *_LINE_KEY,
        F.encode("text", _SINGLE_BYTE_ENCODING).cast("string").alias("text"),
    ]
    return materialize(
        fragments.where(is_complete_line)
        .select(utf8_columns)
        .union(reassembled_lines.select(utf8_columns))
    )


def _lines_to_records(lines: DataFrame, consecutive: bool) -> DataFrame:
    spans = _find_multiline_spans(lines).withColumn(
        "line_no", F.explode(F.sequence("first", "last"))
    )
    span_lines = materialize(
        lines.join(broadcast_if_small(materialize(spans)), _LINE_KEY)
    )
    invalid_lines = span_lines.where(
        F.expr("line_no NOT IN (first, last)") & ~continues_quoted_field(F.col("text"))
    )
    valid_span_lines = materialize(
        span_lines.join(invalid_lines, ["file_name", "first"], "left_anti")
    )
    multiline_records = valid_span_lines.groupBy(
        "file_name", F.col("first").alias("line_no")
    ).agg(
        F.expr(
            r"array_join(sort_array(collect_list(struct(line_no, text))).text, '\n') AS text"
        )
    )
    records = lines.join(
        broadcast_if_small(valid_span_lines.select(_LINE_KEY)), _LINE_KEY, "left_anti"
    ).union(multiline_records)
    if consecutive:
        records = ChunkedWindow(lines, ["file_name"], ["line_no"]).scan(
            records, record_no=running_row_number()
        )
    # Strip the carriage return at byte level to preserve invalid UTF-8 for the loader to detect.
    strip_cr_expr = "STRING(substring(BINARY(text), 1, octet_length(text) - 1))"
    return records.selectExpr(
        "file_name",
        "record_no" if consecutive else "line_no AS record_no",
        rf"IF(endswith(text, '\r'), {strip_cr_expr}, text) AS record_text",
    )


def _find_multiline_spans(lines: DataFrame) -> DataFrame:
    """Return the `first` and `last` line numbers of each quoted field that spans multiple lines."""
    text = F.col("text")
    odd_quote_lines = lines.where(F.regexp_count(text, F.lit('"')) % 2 == 1).select(
        *_LINE_KEY,
        opens_quoted_field(text).alias("opens"),
        closes_quoted_field(text).alias("closes"),
    )
    odd_quote_lines = materialize(odd_quote_lines)
    file_window = ChunkedWindow(odd_quote_lines, ["file_name"], ["line_no"])
    with_previous = file_window.scan(
        odd_quote_lines,
        nth=running_row_number(),
        before=previous_row("line_no", "opens"),
    )
    candidates = with_previous.withColumn(
        "can_close", F.expr("coalesce(before.opens, FALSE) AND closes")
    )
    # A line like `",4,7` can open or close a field; in a run of such lines, every second one closes.
    run_start = preceding_max(F.when(~F.col("can_close"), F.col("nth")))
    closing_lines = file_window.scan(candidates, start=run_start).where(
        "can_close AND (nth - start) % 2 = 1"
    )
    return closing_lines.selectExpr(
        "file_name", "before.line_no AS first", "line_no AS last"
    )
