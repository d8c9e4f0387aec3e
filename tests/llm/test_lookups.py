import pytest

from cartlake.llm.lookups import (
    BROADCAST_BYTES_OPTION,
    materialize_lookup,
    join_selective_lookup,
    apply_bloom_filter,
)
from tests.builders import collect_sorted
from tests.llm.texts import uses_python_udf


def make_hashed_keys(spark, id_col: str, stop: int, step: int = 1):
    return spark.range(0, stop, step).selectExpr(
        f"id AS {id_col}", "xxhash64(id) AS key"
    )


def test_bloom_filter_at_three_bytes_per_key_has_full_recall_and_few_false_positives(
    spark, set_option
):
    set_option(BROADCAST_BYTES_OPTION, 3 * 10_000)
    df = make_hashed_keys(spark, "n", 200_000)
    filtered_df = apply_bloom_filter(
        df, make_hashed_keys(spark, "wanted", 200_000, 20), "key"
    )
    assert filtered_df.columns == df.columns and not uses_python_udf(filtered_df)
    assert filtered_df.where("n % 20 = 0").count() == 10_000
    assert filtered_df.where("n % 20 != 0").count() < 0.01 * 190_000


@pytest.mark.parametrize("bound", [-1, 1000, 1 << 20])
@pytest.mark.parametrize("stop", [0, 5000])
def test_join_result_is_independent_of_broadcast_threshold(
    spark, set_option, bound, stop
):
    set_option(BROADCAST_BYTES_OPTION, bound)
    set_option("spark.sql.autoBroadcastJoinThreshold", -1)
    lookup = materialize_lookup(make_hashed_keys(spark, "wanted", stop, 7))
    joined_df = join_selective_lookup(make_hashed_keys(spark, "n", 5000), lookup, "key")
    assert collect_sorted(joined_df, "n", "wanted") == [
        (n, n) for n in range(0, stop, 7)
    ]
