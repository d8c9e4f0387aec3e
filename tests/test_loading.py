import csv
import io
import random

import pytest

from cartlake.jobs import loads
from cartlake.loading import load_table, load_with_quarantine, parse_records
from cartlake.sources.csv_files import read_csv_records, blocks_to_records
from cartlake.tables import AISLES, PRODUCTS
from tests.builders import EXPORT_TABLES, make_df, collect_sorted, write_export

RECORD_COLUMNS = {"file_name": "string", "record_no": "bigint", "record_text": "string"}


def make_records_df(spark, *records):
    return make_df(
        spark,
        RECORD_COLUMNS,
        [("a", n, text) for n, text in enumerate(["header", *records], 1)],
    )


def test_parsing_distinguishes_null_from_empty_string(spark):
    long_name = '""x' * 50_000
    parsed_df = parse_records(
        make_records_df(
            spark, "1,", '2,""', " +03 ,NULL", '"4"," a,""b""\\\n"', f'5,"{long_name}"'
        ),
        AISLES,
    )
    expected_names = [None, "", "NULL", ' a,"b"\\\n', '"x' * 50_000]
    assert collect_sorted(
        parsed_df.where("fault IS NULL"), "aisle_id", "aisle"
    ) == list(enumerate(expected_names, 1))


@pytest.mark.parametrize(
    "bad", ['2,"open', '2,st"ray', "2", "2,b,c", ",b", "x,b", "2.0,b", "1,b"]
)
def test_bad_record_rejects_load_and_preserves_existing_rows(spark, lake, bad):
    lake.source(AISLES).replace(make_df(spark, AISLES.columns, [(9, "old")]))
    report = load_table(lake, AISLES, make_records_df(spark, "1,a", bad))
    assert (report.status, report.bad_records + report.repeated_keys) == ("rejected", 1)
    assert collect_sorted(lake.source(AISLES).read()) == [(9, "old")]


def test_missing_file_is_rejected_but_header_only_file_truncates_table(
    spark, lake, tmp_path
):
    no_file_df = read_csv_records(spark, str(tmp_path / "aisles*.csv"))
    assert load_table(lake, AISLES, no_file_df)[-2:] == ("rejected", 0)
    assert lake.source(AISLES).read().columns == list(AISLES.columns)
    assert load_table(lake, AISLES, make_records_df(spark, "1,a"))[-2:] == ("loaded", 1)
    assert load_table(lake, AISLES, no_file_df)[-2:] == ("rejected", 1)
    assert load_table(lake, AISLES, make_records_df(spark))[-2:] == ("loaded", 0)
    assert lake.source(AISLES).read().isEmpty()


def test_rerun_overwrites_table_and_quarantine(spark, lake):
    load_with_quarantine(lake, AISLES, make_records_df(spark, "7,old", "older"))
    load_with_quarantine(lake, AISLES, make_records_df(spark, '1,"a', "1,b", "1,c"))
    assert collect_sorted(lake.source(AISLES).read()) == [(1, "b")]
    expected_quarantined = [
        ("a", 2, '1,"a', "malformed"),
        ("a", 4, "1,c", "repeated_key"),
    ]
    assert (
        collect_sorted(lake.table("quarantine", "aisles").read())
        == expected_quarantined
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_round_trips_across_many_input_splits(
    spark, lake, tmp_path, set_option, short_stretches, line_end
):
    set_option("spark.sql.files.maxPartitionBytes", 700)
    rng = random.Random(5)
    fragments = ["a", "é🍐", " ", ",", '"', "\\", "\n", "\n", "\r\n"]
    rows = [
        (n, "".join(rng.choices(fragments, k=1 + n % 6)), n % 3, None)
        for n in range(400)
    ]
    for part in range(2):
        with open(tmp_path / f"{part}.csv", "w", newline="", encoding="utf-8") as file:
            csv.writer(file, lineterminator=line_end).writerows(
                [PRODUCTS.columns, *rows[part::2]]
            )
    report = load_table(lake, PRODUCTS, read_csv_records(spark, f"{tmp_path}/*.csv"))
    assert (
        report.status == "loaded"
        and collect_sorted(lake.source(PRODUCTS).read()) == rows
    )


def test_unclosed_quote_does_not_merge_adjacent_records(spark, tmp_path):
    # Synthetic data: valid records between two malformed ones.
    records = ["id,name", '1,"open', "2,b", "", '3,"two\nlines"', '4,"open too', "5,e"]
    (tmp_path / "aisles.csv").write_text("\n".join(records))
    records_df = read_csv_records(spark, str(tmp_path / "aisles.csv"))
    assert collect_sorted(records_df, "record_no", "record_text") == list(
        enumerate(records, 1)
    )


def test_large_multiline_quoted_field_is_read_as_one_record(
    spark, lake, tmp_path, set_option
):
    set_option("spark.sql.files.maxPartitionBytes", 50_000)
    multiline_value = "\n".join(f"{n},looks like a record" for n in range(10, 20_010))
    (tmp_path / "aisles.csv").write_text(f'id,name\n1,a\n2,"{multiline_value}"\n3,c\n')
    records_df = read_csv_records(
        spark, str(tmp_path / "aisles.csv"), consecutive=False
    )
    assert collect_sorted(records_df, "record_no") == [(1,), (2,), (3,), (20_003,)]
    assert load_table(lake, AISLES, records_df).status == "loaded"
    assert collect_sorted(lake.source(AISLES).read()) == [
        (1, "a"),
        (2, multiline_value),
        (3, "c"),
    ]


def test_two_unmatched_quotes_do_not_merge_quoted_records_between_them(spark, tmp_path):
    # Synthetic data: the first and last data records are malformed.
    records = ["id,name", '1,"open', '2,"sound"', '3,closed"']
    (tmp_path / "aisles.csv").write_text("\n".join(records))
    records_df = read_csv_records(spark, str(tmp_path / "aisles.csv"))
    assert collect_sorted(records_df, "record_no", "record_text") == list(
        enumerate(records, 1)
    )


def split_into_blocks(files, block_size):
    return [
        (file_id, offset // block_size + 1, content[offset : offset + block_size])
        for file_id, content in enumerate(files)
        for offset in range(0, max(len(content), 1), block_size)
    ]


@pytest.mark.parametrize("size", [1, 37])
def test_csv_round_trips_across_arbitrary_block_boundaries(
    spark, lake, short_stretches, size
):
    rng, buffer = random.Random(7), io.StringIO()
    fragments = ["a", "é🍐", ",", '"', "\n", "\r", "\r\n"]
    rows = [
        (n, "".join(rng.choices(fragments, k=1 + n % 6)), n % 3, None)
        for n in range(80)
    ]
    csv.writer(buffer).writerows([PRODUCTS.columns, *rows])
    files = [buffer.getvalue().encode("utf-8-sig"), b"", b"only,a,header,line\n"]
    blocks_df = make_df(
        spark,
        EXPORT_TABLES["product_file_blocks"],
        split_into_blocks(files, size)[::-1],
    )
    assert load_table(lake, PRODUCTS, blocks_to_records(blocks_df)).status == "loaded"
    assert collect_sorted(lake.source(PRODUCTS).read()) == rows


def test_corrupt_blocks_are_quarantined_per_record(spark, tmp_path, empty_export):
    # Synthetic data: an invalid UTF-8 byte, a blank line, a duplicate key and a truncated record.
    content = b'h\n1,a,1,1\r\n2,\xff,1,1\r\n\n1,again,1,1\n3,"cut'
    export = write_export(tmp_path, product_file_blocks=split_into_blocks([content], 8))
    assert collect_sorted(
        loads.csv_load_from_blocks(spark, export), "record_no", "status"
    ) == [
        (2, "loaded"),
        (3, "malformed"),
        (4, "malformed"),
        (5, "repeated_key"),
        (6, "malformed"),
    ]
    assert loads.csv_load_from_blocks(spark, empty_export).isEmpty()
