"""Predict a product's department from the tokens in its name.

Implements multinomial naive Bayes as one aggregation and one join. The model is a table with one
row per distinct training token, so it has no vocabulary limit and stays distributed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.learning.store import ModelResult, holdout_split
from cartlake.operators.joins import join_group_aggregates
from cartlake.scratch import materialize
from cartlake.tables import Shop

SMOOTHING = 0.3


def _tokenize_product_name() -> Column:
    name = F.lower(F.coalesce("product_name", F.lit("")))
    return F.sort_array(
        F.array_distinct(F.regexp_extract_all(name, F.lit(r"[\p{L}\p{N}]+"), 0))
    )


def fit_departments(products_df: DataFrame) -> DataFrame:
    """Fit the naive Bayes model, returning one row per `word` with an array of `departments`.

    Each entry holds the department's unnormalized log `prior`, the log-likelihood of an unseen
    token (`cost`) and this token's log-likelihood `gain` over an unseen one. The empty-string
    row lists all departments and provides the fallback for names with no known tokens.
    """
    tokens_df = products_df.withColumn(
        "word", F.explode(F.array_append(_tokenize_product_name(), ""))
    )
    counts_df = materialize(tokens_df.groupBy("word", "department_id").count())
    smoothing_mass = SMOOTHING * counts_df.select(F.count_distinct("word")).first()[0]
    department_stats_df = counts_df.groupBy("department_id").agg(
        F.expr("ln(sum(IF(word = '', count, 0))) AS prior"),
        F.log(SMOOTHING / (F.sum("count") + smoothing_mass)).alias("cost"),
    )
    gain = F.log1p(F.col("count") / SMOOTHING).alias("gain")
    return (
        join_group_aggregates(counts_df, department_stats_df, ["department_id"])
        .groupBy("word")
        .agg(
            F.collect_list(F.struct("department_id", "prior", "cost", gain)).alias(
                "departments"
            )
        )
    )


def _most_common_department(model_df: DataFrame) -> Column:
    priors_df = model_df.where("word = ''").select(F.inline("departments"))
    majority_class = priors_df.orderBy(F.desc("prior"), "department_id").first()
    return F.lit(majority_class and majority_class.department_id).cast("bigint")


def score_departments(model_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Add `predicted_department_id` to a DataFrame with a `product_name` column.

    Predict the most likely department among those that share a token with the name, falling back
    to the most common department.
    """
    tokenized_df = products_df.withColumn("_words", _tokenize_product_name())
    tokens_df = (
        tokenized_df.select("_words")
        .distinct()
        .select("_words", F.explode("_words").alias("word"))
    )
    predictions_df = (
        tokens_df.join(model_df, "word")
        .groupBy("_words")
        .agg(
            F.count("*").alias("known"),
            F.flatten(F.collect_list("departments")).alias("found"),
        )
        .select("_words", "known", F.inline(F.sort_array("found")))
        .groupBy("_words", "department_id")
        .agg(F.expr("max(prior + known * cost) + sum(gain) AS score"))
        .groupBy("_words")
        .agg(F.expr("min_by(department_id, struct(-score, department_id)) AS _best"))
    )
    prediction = F.coalesce("_best", _most_common_department(model_df)).alias(
        "predicted_department_id"
    )
    return join_group_aggregates(
        tokenized_df, predictions_df, ["_words"], "left"
    ).select(*products_df.columns, prediction)


def predict_departments(shop: Shop) -> ModelResult:
    """Fit on labelled products in the training split and predict every product's department."""
    known_departments_df = shop.departments.selectExpr(
        "department_id", "TRUE AS is_known"
    )
    split = F.when(F.col("is_known"), holdout_split("product_id")).otherwise(
        "unlabelled"
    )
    products_df = materialize(
        shop.products.join(known_departments_df, "department_id", "left").select(
            "product_id", "product_name", "department_id", split.alias("split")
        )
    )
    model_df = materialize(fit_departments(products_df.where("split = 'fit'")))
    scored_df = materialize(
        score_departments(model_df, products_df).drop("product_name")
    )
    holdout_df = scored_df.where("split = 'holdout'")
    metrics_df = holdout_df.withColumn(
        "commonest", _most_common_department(model_df)
    ).selectExpr(
        "count(*) AS holdout_rows",
        "avg(INT(department_id = predicted_department_id)) AS accuracy",
        "avg(INT(department_id = commonest)) AS baseline_accuracy",
    )
    return ModelResult(scored_df, metrics_df.first().asDict(), model_df)
