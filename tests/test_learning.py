"""Test each model against its baseline on holdout data, and on edge-case and empty input."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartlake.functions.instants import HOUR_MS
from cartlake.jobs import models
from cartlake.jobs.shared_sql import ORDER_INSERTS, DENORMALIZED_LINES
from cartlake.learning import departments, order_gaps, reorders
from cartlake.learning.store import load_metrics, load_model
from cartlake.sources.export import Export
from cartlake.tables import ORDERS, PRODUCTS, Shop
from tests.builders import (
    START_MS,
    Message,
    envelope,
    make_df,
    messages,
    collect_sorted,
    write_export,
)
from tests.compare import fetch_rows


@pytest.fixture(params=["odd_export", "medium_export"])
def export(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    "job",
    [
        models.reorder_prediction,
        models.product_recommendations,
        models.customer_segments,
        models.next_order_gap,
        models.product_department_from_name,
        models.product_substitutes,
        models.change_feed_anomalies,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_export, job):
    assert job(spark, empty_export).isEmpty()


def test_reorder_examples_and_labels(spark, odd_export):
    expected_sql = """
        SELECT DISTINCT target.order_id, product_id, user_id,
               CASE WHEN target.eval_set = 'test' THEN 'test'
                    WHEN user_id % 5 = 0 THEN 'holdout' ELSE 'fit' END,
               if(target.eval_set = 'test', NULL, EXISTS (
                   FROM train_order_lines AS t
                   WHERE t.order_id = target.order_id AND t.product_id = l.product_id)::INT)
        FROM source_orders AS target JOIN source_orders AS past USING (user_id)
        JOIN source_order_lines AS l ON l.order_id = past.order_id
        WHERE target.eval_set IN ('train', 'test')
          AND coalesce(past.eval_set, '') NOT IN ('train', 'test')
        ORDER BY 1, 2"""
    rows = collect_sorted(models.reorder_prediction(spark, odd_export))
    assert [row[:-1] for row in rows] == fetch_rows(odd_export, expected_sql) != []
    assert all(0 <= row[-1] <= 1 for row in rows)


def test_reorder_model_beats_baselines_and_scores_match_after_reload(
    spark, lake, medium_export
):
    scored_df = models.reorder_prediction(spark, medium_export, lake)
    metrics = load_metrics(lake, "reorder_prediction")
    assert metrics["log_loss"] < metrics["baseline_log_loss"]
    assert metrics["auc"] > metrics["baseline_auc"] > 0.5

    holdout_pdf = scored_df.where("split = 'holdout'").toPandas()
    ranks = holdout_pdf.probability.rank()
    is_positive = holdout_pdf.label == 1
    auc = (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()
    assert metrics["auc"] == pytest.approx(auc, abs=1e-3)

    export = Export(spark, medium_export)
    examples_df = reorders.build_reorder_examples(
        export, export.next_order_lines.limit(0)
    )
    rescored_df = reorders.score_reorders(
        load_model(lake, "reorder_prediction"), examples_df
    )
    columns = ["order_id", "product_id", "probability"]
    assert collect_sorted(rescored_df, *columns) == collect_sorted(scored_df, *columns)


def test_gap_model_beats_mean_baseline_without_target_leakage(
    spark, lake, medium_export
):
    scored_df = models.next_order_gap(spark, medium_export, lake)
    metrics = load_metrics(lake, "next_order_gap")
    assert (
        metrics["holdout_rows"] > 100
        and metrics["rmse"] <= 0.9 * metrics["baseline_rmse"]
    )

    holdout_ids = [
        row.order_id for row in scored_df.where("split = 'holdout'").collect()
    ]
    days = F.when(F.col("order_id").isin(holdout_ids), 0).otherwise(
        F.col("days_since_prior_order")
    )
    masked_df = Export(spark, medium_export).orders.withColumn(
        "days_since_prior_order", days
    )
    rescored_df = order_gaps.predict_gaps(Shop(lambda spec: masked_df)).rows
    columns = ["user_id", "predicted_days"]
    assert dict(collect_sorted(rescored_df, *columns)) == pytest.approx(
        dict(collect_sorted(scored_df, *columns))
    )


def test_gap_targets(spark, odd_export):
    expected_sql = """
        SELECT user_id, last(order_id ORDER BY order_number, order_id), count(*) - 1,
               if(user_id % 5 = 0, 'holdout', 'fit'),
               last(days_since_prior_order ORDER BY order_number, order_id)
        FROM source_orders
        WHERE user_id + order_number IS NOT NULL AND days_since_prior_order BETWEEN 0 AND 30
        GROUP BY user_id HAVING count(*) > 1 ORDER BY user_id"""
    rows = collect_sorted(models.next_order_gap(spark, odd_export))
    assert [row[:-1] for row in rows] == fetch_rows(odd_export, expected_sql) != []
    assert all(0 <= row[-1] <= 30 for row in rows)


def test_department_model_beats_baseline_and_ignores_case_and_padding(
    spark, lake, medium_export
):
    models.product_department_from_name(spark, medium_export, lake)
    metrics = load_metrics(lake, "product_department_from_name")
    assert metrics["accuracy"] >= metrics["baseline_accuracy"] + 0.4

    names = [("Mild Butter",), ("  mILD bUTTER ",), (None,), ("",), ("  ",)]
    model = load_model(lake, "product_department_from_name")
    scored_df = departments.score_departments(
        model, make_df(spark, {"product_name": "string"}, names)
    )
    predictions = dict(scored_df.collect())
    assert predictions["Mild Butter"] == predictions["  mILD bUTTER "]
    assert predictions[None] == predictions[""] == predictions["  "] is not None


def test_department_model_learns_from_rare_tokens(spark):
    products_df = spark.range(300_000).selectExpr(
        "concat('w', id) AS product_name", "id % 3 department_id"
    )
    scored_df = departments.score_departments(
        departments.fit_departments(products_df), products_df
    )
    assert scored_df.where("predicted_department_id != department_id").isEmpty()


def test_every_edge_case_product_gets_a_department_seen_in_training(spark, odd_export):
    rows = models.product_department_from_name(spark, odd_export).collect()
    assert [(len(rows),)] == fetch_rows(
        odd_export, "SELECT count(*) FROM source_products"
    )
    training_labels = {row.department_id for row in rows if row.split == "fit"}
    assert {row.predicted_department_id for row in rows} <= training_labels - {None, 99}


def test_segments_converge_and_match_or_beat_top_department_baseline(
    spark, lake, export
):
    counts = defaultdict(Counter)
    for user, department in fetch_rows(
        export, f"SELECT user_id, department_id FROM {DENORMALIZED_LINES}"
    ):
        if None not in (user, department):
            counts[user][department] += 1
    segments_pdf = models.customer_segments(spark, export, lake).toPandas()
    assert dict(zip(segments_pdf.user_id, segments_pdf.total_items)) == {
        u: c.total() for u, c in counts.items()
    }
    assert set(segments_pdf.segment) <= set(range(8))

    department_ids = sorted(
        {department for user_counts in counts.values() for department in user_counts}
    )
    profiles = np.array(
        [
            [counts[u][d] / counts[u].total() for d in department_ids]
            for u in segments_pdf.user_id
        ]
    )

    def compute_centroid_distances(labels):
        cluster_ids, cluster_index = np.unique(labels, return_inverse=True)
        centroids = np.array(
            [profiles[labels == cluster_id].mean(axis=0) for cluster_id in cluster_ids]
        )
        distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
        return distances[np.arange(len(labels)), cluster_index], distances.min(axis=1)

    assigned_dist, nearest_dist = compute_centroid_distances(
        segments_pdf.segment.to_numpy()
    )
    assert segments_pdf.distance.to_numpy() == pytest.approx(assigned_dist)
    assert np.mean(assigned_dist <= nearest_dist + 1e-12) >= 0.95
    top_departments = profiles.argmax(axis=1)
    most_common = np.argsort(-np.bincount(top_departments), kind="stable")[:7]
    baseline_dist, _ = compute_centroid_distances(
        np.where(np.isin(top_departments, most_common), top_departments, -1)
    )
    assert assigned_dist.sum() <= baseline_dist.sum() + 1e-9
    sizes_df = (
        spark.table("gold.segment_profiles").select("segment", "customers").distinct()
    )
    assert dict(sizes_df.collect()) == Counter(segments_pdf.segment)


def test_recommendations_are_new_complete_and_ordered(
    spark, lake, export, medium_export
):
    purchased = defaultdict(set)
    recommended = defaultdict(list)
    for user, product in fetch_rows(
        export, f"SELECT user_id, product_id FROM {DENORMALIZED_LINES}"
    ):
        if user is not None:
            purchased[user].add(product)
    next_lines_sql = "train_order_lines JOIN source_orders USING (order_id)"
    next_purchases = set(
        fetch_rows(export, f"SELECT user_id, product_id FROM {next_lines_sql}")
    )
    for user, *row in collect_sorted(
        models.product_recommendations(spark, export, lake)
    ):
        recommended[user].append(row)

    buyer_counts = Counter(
        product for products in purchased.values() for product in products
    )
    by_popularity = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    hits = {"hits": 0, "baseline_hits": 0}
    assert set(recommended) <= set(purchased)
    for user, products in purchased.items():
        candidates = [product for product in by_popularity if product not in products]
        assert [row[0] for row in recommended[user]] == list(
            range(1, min(10, len(candidates)) + 1)
        )
        assert len({row[1] for row in recommended[user]} & set(candidates)) == len(
            recommended[user]
        )
        assert sorted(recommended[user], key=lambda row: -row[2]) == recommended[user]
        assert all(
            is_hit == ((user, product) in next_purchases)
            for _, product, _, is_hit in recommended[user]
        )
        hits["hits"] += sum(row[3] for row in recommended[user])
        hits["baseline_hits"] += sum(
            (user, product) in next_purchases for product in candidates[:10]
        )
    assert load_metrics(lake, "product_recommendations") == hits
    assert export != medium_export or hits["hits"] > 1.2 * hits["baseline_hits"]


def test_forecast_counts_orders_and_beats_mean_baseline(spark, lake, data_dir):
    export = str(data_dir / "sf0.1")
    forecast_df = models.hourly_demand_forecast(spark, export, lake)
    metrics = load_metrics(lake, "hourly_demand_forecast")
    assert metrics["mae"] <= metrics["baseline_mae"] / 2
    order_times = fetch_rows(
        export, f"SELECT min(committed_ms) FROM {ORDER_INSERTS} GROUP BY order_id"
    )
    orders_per_hour = Counter(ms - ms % HOUR_MS for (ms,) in order_times)
    holdout_hours = [START_MS + hour * HOUR_MS for hour in range(504, 672)]
    actual = collect_sorted(forecast_df, F.unix_millis("hour_start"), "actual_orders")
    assert actual == [(start, orders_per_hour[start]) for start in holdout_hours]


def test_forecast_excludes_holdout_week_from_training(spark, tmp_path):
    order = envelope(ORDERS, "c", (1, *[None] * 6), at=504 * HOUR_MS)
    export = write_export(
        tmp_path, order_messages=messages(ORDERS, [order, order, None])
    )
    rows = collect_sorted(
        models.hourly_demand_forecast(spark, export), "actual_orders", "forecast_orders"
    )
    assert rows == [(0, 0.0)] * 167 + [(1, 0.0)]


def test_substitutes_for_deleted_product_are_ranked_by_swaps(spark, lake, tmp_path):
    """Customers swap 1 for 2. Best seller 3 co-occurs with both, and 4 is in another aisle."""
    baskets = [[1, 3], [2, 3, 4], [1, 3]]
    orders = [
        (10 * u + n, u, "prior", n, 0, 0, None) for u in range(1, 21) for n in range(3)
    ]
    aisle_by_product = {1: 1, 2: 1, 3: 1, 4: 2, 5: None}
    delete_event = envelope(PRODUCTS, "d", before=(1, None, None, None))
    export = write_export(
        tmp_path,
        source_products=[
            (product, "", aisle, 1) for product, aisle in aisle_by_product.items()
        ],
        source_orders=orders,
        source_order_lines=[
            (row[0], p, 1, 0) for row in orders for p in baskets[row[3]]
        ],
        product_messages=messages(PRODUCTS, [delete_event]),
    )
    substitutes_df = models.product_substitutes(spark, export, lake)
    assert load_metrics(lake, "product_substitutes")["prior_weight"] == 1
    assert collect_sorted(
        substitutes_df, "product_id", "is_deleted", "place", "substitute_id", "swaps"
    ) == [
        (1, True, 1, 2, 20),
        (1, True, 2, 3, 0),
        (2, False, 1, 3, 0),
        (3, False, 1, 2, 0),
    ]


def test_co_purchase_similarity_outranks_popularity_without_swaps(
    spark, lake, tmp_path
):
    """In each aisle, 1 and 2 co-occur with the same product from another aisle; 3 sells best."""
    histories = [
        [[10 * a + 1, 10 * a + 5], [10 * a + 2, 10 * a + 5]] for a in range(1, 21)
    ]
    for a in range(21):
        histories += [
            [[10 * a + 1, 10 * a + 5]],
            [[10 * a + 2, 10 * a + 5]],
            *[[[10 * a + 3]]] * 3,
        ] * 6
    baskets = [
        (2 * u + n, u, n, items)
        for u, history in enumerate(histories)
        for n, items in enumerate(history)
    ]
    products = {product for *_, items in baskets for product in items}
    export = write_export(
        tmp_path,
        source_products=[(product, "", product // 5, 1) for product in products],
        source_orders=[
            (order, user, "prior", n, 0, 0, None) for order, user, n, _ in baskets
        ],
        source_order_lines=[
            (order, product, 1, 0) for order, *_, items in baskets for product in items
        ],
    )
    substitutes_df = models.product_substitutes(spark, export, lake, n=1)
    assert collect_sorted(
        substitutes_df.where("product_id = 1"), "substitute_id", "swaps"
    ) == [(2, 0)]
    metrics = load_metrics(lake, "product_substitutes")
    assert (metrics["hit_rate"], metrics["baseline_hit_rate"]) == (1, 0)


def test_substitutes_match_or_beat_best_seller_baseline_on_holdout_swaps(
    spark, lake, export
):
    rows = models.product_substitutes(spark, export, lake).collect()
    deleted_ids = {row.product_id for row in rows if row.is_deleted}
    assert rows and all(
        row.substitute_id not in deleted_ids | {row.product_id} for row in rows
    )
    metrics = load_metrics(lake, "product_substitutes")
    assert (
        not metrics["holdout_swaps"]
        or metrics["hit_rate"] >= metrics["baseline_hit_rate"]
    )


@pytest.mark.parametrize("stray_ms", [[], [0, START_MS + 10**12]])
def test_only_injected_incidents_are_flagged_as_anomalies(spark, tmp_path, stray_ms):
    rng, rows = random.Random(6), []
    incidents = {60: "burst", 108: "silence", 204: "deletes", 252: "delay"}
    for hour in range(14 * 24):
        incident = incidents.get(hour)
        baseline_volume = 25 - 20 * math.cos(hour * math.pi / 12) + rng.randint(-3, 3)
        for _ in range(
            int(baseline_volume) * {"burst": 4, "silence": 0}.get(incident, 1)
        ):
            op = "d" if rng.random() < (0.8 if incident == "deletes" else 0.05) else "c"
            delay_ms = rng.randrange(500, 3000) * (400 if incident == "delay" else 1)
            value = envelope(ORDERS, op, at=hour * HOUR_MS - delay_ms).encode()
            rows.append(
                Message(len(rows), 0, "orders", START_MS + hour * HOUR_MS, None, value)
            )
    rows += [
        Message(len(rows) + n, 0, "orders", ms, None, None)
        for n, ms in enumerate(stray_ms)
    ]
    hourly_df = models.change_feed_anomalies(
        spark, write_export(tmp_path, order_messages=rows)
    )
    hour = (F.unix_millis("window_start") - START_MS) / HOUR_MS
    assert (
        dict(collect_sorted(hourly_df.where("is_anomaly"), hour, "reasons"))
        == incidents
    )
    assert hourly_df.count() == 14 * 24 + len(stray_ms)


def test_anomaly_scores_are_finite_for_edge_case_feeds(spark, odd_export):
    scores = (
        models.change_feed_anomalies(spark, odd_export).select("volume_score").collect()
    )
    assert scores and all(math.isfinite(score) for (score,) in scores)
