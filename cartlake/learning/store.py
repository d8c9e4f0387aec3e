"""Store and load fitted models in the lake, along with their evaluation and baseline metrics."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.sources.lake import Lake
from cartlake.sources.versions import VersionLog

logger = logging.getLogger(__name__)


class ModelResult(NamedTuple):
    """Predictions, metrics and an optional model (an MLlib pipeline or a DataFrame)."""

    rows: DataFrame
    metrics: dict[str, float | None]
    model: PipelineModel | DataFrame | None = None


def holdout_split(id_column: str) -> Column:
    """Deterministically assign IDs divisible by five to `holdout` and the rest to `fit`."""
    return F.when(F.col(id_column) % 5 == 0, "holdout").otherwise("fit")


def linear_score(model: PipelineModel) -> Column:
    """Convert a fitted assembler and linear model to an expression over the feature columns."""
    assembler, linear_model = model.stages
    weights = zip(
        assembler.getInputCols(), linear_model.coefficients.toArray().tolist()
    )
    return sum(
        (F.col(name) * weight for name, weight in weights),
        F.lit(linear_model.intercept),
    )


def publish(lake: Lake, name: str, result: ModelResult) -> DataFrame:
    """Save any model as a new version, write the predictions to `gold.<name>` and return them."""
    if result.model is not None:
        versions = VersionLog(lake.spark, lake.path("models", name))
        latest = versions.latest()
        folder = versions.new_folder(latest)
        is_table = isinstance(result.model, DataFrame)
        save = result.model.write.parquet if is_table else result.model.save
        save(f"{versions.path}/{folder}")
        versions.publish(latest, [folder], metrics=result.metrics, is_table=is_table)
    logger.info("%s: %s", name, result.metrics)
    return lake.table("gold", name).replace(result.rows, metrics=result.metrics)


def load_metrics(lake: Lake, name: str) -> dict[str, float | None]:
    return lake.table("gold", name).notes()["metrics"]


def load_model(lake: Lake, name: str) -> PipelineModel | DataFrame:
    versions = VersionLog(lake.spark, lake.path("models", name))
    latest = versions.latest()
    if not latest.number:
        raise FileNotFoundError(f"no model has been stored in {versions.path}")
    load = (
        lake.spark.read.parquet
        if latest.details.get("is_table")
        else PipelineModel.load
    )
    return load(f"{versions.path}/{latest.folders[0]}")
