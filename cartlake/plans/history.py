"""Table history: point-in-time snapshots, net changes, SCD Type 2 versions and audit trails.

`changes` is always the output of `get_applicable_changes`, and `change_log` has the bronze schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.functions.instants import millis_to_timestamp
from cartlake.functions.nulls import all_not_null
from cartlake.operators.changes import (
    VERSION_COLUMNS,
    get_applicable_changes,
    apply_changes,
    get_inserts,
    get_latest_per_key,
    live,
)
from cartlake.operators.frames import union_by_name, estimate_num_partitions
from cartlake.operators.ranking import top_n_per_group
from cartlake.operators.sequences import (
    ChunkedWindow,
    preceding_max,
    running_row_number,
    previous_row,
    with_running_aggregates,
)
from cartlake.scratch import materialize
from cartlake.tables import ORDER_LINES, PRODUCTS, TableSpec, to_ddl

# A bronze row, including its raw text, uses about as much memory as this many ID-only rows.
_BRONZE_ROW_WEIGHT = 8


def table_as_of(
    bulk_load: DataFrame, changes: DataFrame, spec: TableSpec, as_of_ms: int
) -> DataFrame:
    """Return the rows that existed at `as_of_ms` by applying changes to the bulk load."""
    changes_as_of = changes.where(F.col("_connector_ts_ms") <= as_of_ms)
    return live(apply_changes(bulk_load, changes_as_of, spec)).drop("is_deleted")


def net_changes(
    bulk_load: DataFrame,
    changes: DataFrame,
    spec: TableSpec,
    from_ms: int,
    until_ms: int,
) -> DataFrame:
    """Return the net inserts, updates and deletes between the states at `from_ms` and `until_ms`.

    Only keys that changed in the interval can differ, so only those are looked up in the bulk load.
    """
    key_columns = list(spec.key)
    change_ts_ms = F.col("_connector_ts_ms")
    state = F.when(~F.col("is_deleted"), F.struct(*spec.values))
    versioned_state = F.struct(*VERSION_COLUMNS, state.alias("state"))
    changed_keys = materialize(
        changes.where(change_ts_ms < until_ms)
        .groupBy(key_columns)
        .agg(
            F.max(F.when(change_ts_ms < from_ms, versioned_state)).alias("first"),
            F.max(versioned_state).alias("last"),
        )
        .where(F.col("last._connector_ts_ms") >= from_ms)
    )
    bulk_states = bulk_load.join(changed_keys, key_columns, "left_semi").select(
        *key_columns, F.struct(*spec.values).alias("bulk")
    )
    states = changed_keys.join(bulk_states, key_columns, "left").selectExpr(
        *key_columns, "IF(first IS NULL, bulk, first.state) AS old", "last.state AS new"
    )
    change_type = (
        F.when(F.isnull("old"), "insert")
        .when(F.isnull("new"), "delete")
        .otherwise("update")
    )
    return states.where("old IS DISTINCT FROM new").select(
        *key_columns,
        change_type.alias("change_type"),
        *(F.col("old")[name].alias(f"old_{name}") for name in spec.values),
        *(F.col("new")[name].alias(f"new_{name}") for name in spec.values),
    )


def version_history(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Build SCD Type 2 history: one row per key and version, valid until the next version starts."""
    key_columns = list(spec.key)
    state_columns = [*spec.values, "is_deleted"]
    timestamped_changes = materialize(changes.where(F.isnotnull("_connector_ts_ms")))
    key_window = ChunkedWindow(timestamped_changes, key_columns, VERSION_COLUMNS)
    version_starts = key_window.scan(
        timestamped_changes, before=previous_row(*state_columns)
    ).where(~F.col("before").eqNullSafe(F.struct(*state_columns)))
    versions = materialize(
        key_window.scan(version_starts, version_no=running_row_number()).select(
            *key_columns,
            F.col("version_no").cast("int"),
            *state_columns,
            F.col("updated_at").alias("valid_from"),
        )
    )
    version_ends = versions.selectExpr(
        *key_columns, "version_no - 1 AS version_no", "valid_from AS valid_to"
    )
    return versions.join(version_ends, [*key_columns, "version_no"], "left")


def column_changes(change_log: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per update and changed column.

    An update without a before image is compared with the preceding change for its key.
    """
    messages = get_applicable_changes(
        change_log, spec, keep=["_op", "before_json"]
    ).drop("ingested_at")
    with_preceding = with_running_aggregates(
        materialize(messages.distinct()),
        spec.key,
        VERSION_COLUMNS,
        preceding=previous_row(*spec.columns),
    )
    old_row = F.coalesce(F.from_json("before_json", to_ddl(spec.columns)), "preceding")
    updates = with_preceding.where(
        "_op = 'u' AND (before_json IS NOT NULL OR preceding IS NOT NULL)"
    )

    def build_comparison(column_name: str) -> Column:
        return F.struct(
            F.lit(column_name).alias("column_name"),
            F.col("old_row")[column_name].cast("string").alias("old_value"),
            F.col(column_name).cast("string").alias("new_value"),
        )

    return (
        updates.withColumn("old_row", old_row)
        .select("*", F.inline(F.array(*map(build_comparison, spec.values))))
        .where("old_value IS DISTINCT FROM new_value")
        .selectExpr(
            "_partition AS msg_partition",
            "_offset AS msg_offset",
            "column_name",
            *spec.key,
            "updated_at AS changed_at",
            "old_value",
            "new_value",
        )
    )


def product_at_sale(line_log: DataFrame, product_log: DataFrame) -> DataFrame:
    """Join each inserted order line to its product as of the line's commit time.

    Sales and product changes are unioned into one timeline per product, and the latest change is
    forward-filled. A range join would instead pair every sale with every earlier change.
    """
    sales = get_inserts(line_log, ORDER_LINES).withColumn("is_sale", F.lit(True))
    product_changes = get_applicable_changes(
        product_log, PRODUCTS, keep=["_source_ts_ms"]
    ).select(
        "product_id",
        F.col("_source_ts_ms").alias("committed_ms"),
        F.lit(False).alias("is_sale"),
        "_offset",
        F.struct(*VERSION_COLUMNS, "is_deleted", *PRODUCTS.values).alias("edit"),
    )
    timeline = materialize(
        union_by_name(
            [sales, product_changes.where(all_not_null("committed_ms"))]
        ).distinct()
    )
    sort_columns = ["committed_ms", "is_sale", "order_id", "_offset"]
    forward_filled = with_running_aggregates(
        timeline, ["product_id"], sort_columns, product=preceding_max("edit")
    )
    is_live = ~F.col("product.is_deleted")
    product_state = (
        F.when(F.isnull("product"), "unknown")
        .when(is_live, "live")
        .otherwise("deleted")
    )
    return forward_filled.where("is_sale").select(
        "order_id",
        "product_id",
        millis_to_timestamp("committed_ms").alias("sold_at"),
        product_state.alias("product_state"),
        *(
            F.when(is_live, F.col("product")[name]).alias(name)
            for name in PRODUCTS.values
        ),
    )


def compact_change_log(
    change_log: DataFrame, spec: TableSpec, keep_from_ms: int
) -> DataFrame:
    """Compact the change log so that it rebuilds the same silver table from fewer messages.

    Messages that arrived at or after `keep_from_ms` are only deduplicated. Older ones are reduced
    to the latest change per key, including deletes, so a late change cannot restore a deleted key.

    The latest changes are selected using only the key and version columns. Full rows are sorted
    only for deduplication, in partitions of bounded size.
    """
    num_partitions = estimate_num_partitions(
        change_log.sparkSession, _BRONZE_ROW_WEIGHT * change_log.count()
    )
    is_recent = F.col("_kafka_timestamp") >= F.timestamp_millis(F.lit(keep_from_ms))
    message_id_columns = ["_partition", "_offset"]
    change_id_columns = [*spec.key, *VERSION_COLUMNS]
    recent_messages = change_log.where(is_recent).repartition(
        num_partitions, *message_id_columns
    )
    recent_messages = top_n_per_group(
        recent_messages, message_id_columns, ["_ingested_at"], 1
    )

    older_changes = change_log.where(~is_recent & all_not_null(*spec.key))
    change_id = F.struct(*change_id_columns).alias("_change")
    latest_change_ids = get_latest_per_key(
        older_changes.select(change_id_columns), spec.key
    ).select(change_id)
    partitioned_changes = older_changes.select("*", change_id).repartition(
        num_partitions, "_change"
    )
    latest_changes = partitioned_changes.join(latest_change_ids, "_change", "left_semi")
    compacted = top_n_per_group(
        latest_changes, ["_change"], ["_ingested_at"], 1
    ).select(change_log.columns)
    return compacted.unionByName(recent_messages.drop("place"))
