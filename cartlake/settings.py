"""Storage and streaming configuration for the lake."""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass, field, fields

ENV_PREFIX = "CARTLAKE_"

# Spark session options required to enable Delta Lake.
_DELTA_OPTIONS = {
    "spark.sql.extensions": "io.delta.sql.DeltaSparkSessionExtension",
    "spark.sql.catalog.spark_catalog": "org.apache.spark.sql.delta.catalog.DeltaCatalog",
}


def _setting(default, description: str, parse=str):
    return field(default=default, metadata={"description": description, "parse": parse})


@dataclass(frozen=True)
class Settings:
    """Each field is also a command line option and a `CARTLAKE_<FIELD>` environment variable."""

    root: str | None = _setting(None, "folder or bucket that holds the lake")
    bronze_path: str | None = _setting(None, "bronze layer, if not <root>/bronze")
    silver_path: str | None = _setting(None, "silver layer, if not <root>/silver")
    gold_path: str | None = _setting(None, "gold layer, if not <root>/gold")
    checkpoint_path: str | None = _setting(
        None, "stream checkpoints, if not <root>/checkpoint"
    )
    table_format: str = _setting("parquet", "parquet or delta")
    catalog: str | None = _setting(
        None, "hive or in-memory, if not as spark-submit has it"
    )
    metastore_uris: str | None = _setting(
        None, "Hive metastore to use; implies the hive catalog"
    )
    rows_per_file: int = _setting(
        1_000_000, "most messages in a bronze or spool file", int
    )

    topic_prefix: str = _setting(
        "shop.source.", "text before the table name in a topic"
    )
    kafka_servers: str | None = _setting(None, "brokers to read change messages from")
    feed_path: str | None = _setting(None, "message files to read instead of a broker")
    start_from: str = _setting(
        "earliest",
        'earliest, latest, an ISO instant, or offsets by partition: {"0": 42}',
    )
    max_offsets_per_batch: int | None = _setting(
        None, "most messages in a batch of a feed", int
    )
    max_files_per_batch: int | None = _setting(
        None, "most files in a batch of any stream", int
    )
    join_salts: int = _setting(
        4, "tasks over which a stream join spreads one hot key", int
    )
    trigger: str | None = _setting(
        None,
        "keep streams running at this interval, such as '30 seconds'; else catch up and stop",
    )

    jdbc_url: str | None = _setting(None, "the shop database")
    jdbc_connections: int = _setting(
        8, "most connections that a job opens at once", int
    )
    jdbc_user: str | None = _setting(None, "database user")
    jdbc_password: str | None = field(default=None, repr=False)

    def __post_init__(self) -> None:
        if self.table_format not in ("parquet", "delta"):
            raise ValueError(
                f"table_format must be parquet or delta, not {self.table_format!r}"
            )
        if self.catalog not in (None, "hive", "in-memory"):
            raise ValueError(f"catalog must be hive or in-memory, not {self.catalog!r}")

    @classmethod
    def from_env(cls, environ: Mapping[str, str] = os.environ, **overrides) -> Settings:
        """Read the environment, then apply `overrides`. Empty variables and None count as unset."""
        values = {}
        for setting in fields(cls):
            if env_value := environ.get(ENV_PREFIX + setting.name.upper()):
                values[setting.name] = setting.metadata.get("parse", str)(env_value)
        values.update(
            {name: value for name, value in overrides.items() if value is not None}
        )
        return cls(**values)

    def session_options(self) -> dict[str, str]:
        """Return the Spark session options required by the configured table format and catalog."""
        options = dict(_DELTA_OPTIONS) if self.table_format == "delta" else {}
        if self.metastore_uris:
            options["spark.hadoop.hive.metastore.uris"] = self.metastore_uris
        if self.catalog or self.metastore_uris:
            options["spark.sql.catalogImplementation"] = self.catalog or "hive"
        return options

    def area_path(self, area: str) -> str:
        """Return the path of a layer or another storage area, such as `state` or `models`."""
        path_overrides = {
            "bronze": self.bronze_path,
            "silver": self.silver_path,
            "gold": self.gold_path,
            "checkpoint": self.checkpoint_path,
        }
        if path_override := path_overrides.get(area):
            return path_override.rstrip("/")
        if not self.root:
            raise ValueError(f"no location for {area}: set --root or {ENV_PREFIX}ROOT")
        return f"{self.root.rstrip('/')}/{area}"
