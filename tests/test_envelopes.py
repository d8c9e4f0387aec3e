import json
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from cartlake.operators.changes import get_applicable_changes
from cartlake.operators.envelopes import (
    change_log,
    extract_snapshot_fields,
    build_snapshot_messages,
)
from cartlake.plans.feed_audit import schema_drift
from cartlake.tables import AISLES, ORDERS, PRODUCTS
from tests.builders import (
    MESSAGE_COLUMNS,
    envelope,
    make_df,
    messages,
    physical_plan,
    collect_sorted,
)


def make_change_log(spark, spec, *values):
    messages_df = make_df(spark, MESSAGE_COLUMNS, messages(spec, values))
    return change_log(messages_df, spec).orderBy("_offset")


def is_json_object(text):
    """Return whether `text` is a valid JSON object.

    `parse_constant=int` rejects NaN and Infinity, which Python accepts but JSON does not allow.
    """
    try:
        return isinstance(json.loads(text, parse_constant=int), dict)
    except ValueError:
        return False


def test_update_to_null_is_not_filled_from_before_image(spark):
    (row,) = make_change_log(
        spark, AISLES, envelope(AISLES, "u", (4, None), (4, "fruit"))
    ).collect()
    assert (row.aisle_id, row.aisle) == (4, None)
    assert (row.before_json, row.after_json) == (
        '{"aisle_id":4,"aisle":"fruit"}',
        '{"aisle_id":4}',
    )


def test_type_mismatch_preserves_large_ids_and_decimals(spark):
    order = (3_000_000_000, 2**40, "prior", "n/a", 2**31, {"hour": 3}, "15")
    log_df = make_change_log(spark, ORDERS, envelope(ORDERS, "c", order))
    expected = (3_000_000_000, 2**40, "prior", None, None, None, Decimal(15), "c", None)
    assert collect_sorted(log_df, *ORDERS.columns, "_op", "_corrupt_record") == [
        expected
    ]


def test_nested_values_and_decimals_with_commas_parse_as_null(spark):
    orders = [
        (1, 1, {"a": 1}, 1, 1, 1, "7,5"),
        (2, 1, '{"a": 1}', 1, 1, 1, 7),
        (3, 1, "[", 1, 1, 1, [7]),
    ]
    log_df = make_change_log(
        spark, ORDERS, *map(envelope, [ORDERS] * 3, [["d"], "[d]", "c"], orders)
    )
    assert collect_sorted(
        log_df, "order_id", "eval_set", "days_since_prior_order", "_op"
    ) == [
        (1, None, None, None),
        (2, '{"a": 1}', Decimal(7), "[d]"),
        (3, "[", None, "c"),
    ]
    escaped_name_df = make_change_log(
        spark, AISLES, '{"\\u006fp" : {}}', '{"\\u006fp" : "{}"}'
    )
    assert collect_sorted(escaped_name_df, "_op") == [(None,), ("{}",)]


def test_value_is_corrupt_iff_not_a_json_object(spark):
    # Synthetic data: one envelope, truncated or missing a character at every position.
    valid = envelope(PRODUCTS, "u", (1, 'a "b"\\ é', 2, None), (1, "}", 2, 3))
    payloads = [valid[:i] for i in range(len(valid))]
    payloads += [valid[:i] + valid[i + 1 :] for i in range(len(valid))]
    payloads += [
        valid + suffix for suffix in ("}", ",", " x", valid, " \n", ',"op":"d"')
    ]
    injection_suffixes = (
        '],"x":[1',
        ',{}],"complete":true}',
        f'],"value":[{{}},{valid}',
        ',{"_seal":0}],"x":[1',
    )
    payloads += [valid + suffix for suffix in injection_suffixes]
    payloads += [
        "null",
        "7",
        '"text"',
        "[]",
        f"[{valid}]",
        "{'op':'c'}",
        '{"ts_ms":NaN}',
        " {} ",
    ]
    rows = make_change_log(spark, PRODUCTS, *payloads, None).collect()
    for text, row in zip(payloads, rows):
        assert row._corrupt_record == (None if is_json_object(text) else text)
        assert (
            is_json_object(text)
            or (row._op, row.product_id, row.before_json) == (None,) * 3
        )
    assert (rows[-1]._corrupt_record, rows[-1]._op) == (None, None)


def test_out_of_range_change_timestamp_becomes_null(spark):
    log_df = make_change_log(spark, AISLES, envelope(AISLES, "c", (1, "a"), at=2**62))
    assert collect_sorted(
        get_applicable_changes(log_df, AISLES), "aisle_id", "updated_at"
    ) == [(1, None)]


def test_schema_drift_counts_duplicate_field_once_using_last_value(spark):
    payload = '{"after":{"aisle_id":1,"a":1,"b":null,"a":null,"b":{"nested":2}}}'
    drift_df = schema_drift(
        {AISLES: make_df(spark, MESSAGE_COLUMNS, messages(AISLES, [payload]))}
    )
    assert collect_sorted(drift_df, "field_name", "messages", "filled") == [
        ("a", 1, 0),
        ("b", 1, 1),
    ]


def test_filters_do_not_duplicate_json_parsing(spark, odd_export):
    log_df = change_log(
        spark.read.parquet(f"{odd_export}/order_messages.parquet"), ORDERS
    )
    filtered_df = get_applicable_changes(log_df, ORDERS).where(
        "user_id > 3 AND NOT is_deleted"
    )
    assert physical_plan(filtered_df).count('{"value":') == 1


names = st.none() | st.text() | st.sampled_from([',"source":{}', '"op":"d","ts_ms":1,'])
ids = st.integers(-(2**63), 2**63 - 1)


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(ids, names, st.none() | ids, ids),
        min_size=8,
        unique_by=lambda r: r[0],
    )
)
def test_snapshot_messages_round_trip(spark, products):
    products_df = make_df(spark, PRODUCTS.columns, products)
    snapshot_df = build_snapshot_messages(
        products_df, PRODUCTS, 1234, "shop.", "source"
    )
    log_df = change_log(snapshot_df, PRODUCTS)
    assert collect_sorted(log_df, *PRODUCTS.columns) == sorted(products)
    assert len(set(collect_sorted(log_df, "_partition", "_offset"))) == len(products)
    lineage = collect_sorted(
        log_df, "_op", "_source_snapshot", "_source_schema", "_source_table", "_topic"
    )
    assert set(lineage) == {("r", "true", "source", "products", "shop.products")}

    snapshot_rows = extract_snapshot_fields(snapshot_df).collect()
    after_images = [tuple(json.loads(row.after_json).values()) for row in snapshot_rows]
    assert sorted(after_images) == sorted(products)
    assert {(row.op, row.ts_ms) for row in snapshot_rows} == {("r", 1234)}
