"""Test the CLI end to end, from CSV ingestion to query results."""

import json

import pytest

from cartlake import cli, commands
from cartlake.settings import Settings
from cartlake.tables import ALL_TABLES, ORDERS, PRODUCTS
from tests.builders import Inbox, envelope
from tests.odd_shop import make_edge_case_tables

CSV_FILES = {
    "departments": "department_id,department\n1,dairy\n",
    "aisles": "aisle_id,aisle\n1,yogurt\n",
    "products": 'product_id,name,aisle_id,department_id\n1,"Skyr,\nplain",1,1\n2,Kefir,1,\n',
    "orders": "order_id,user_id,eval_set,order_number,order_dow,order_hour_of_day,days\n"
    "1,7,prior,1,0,09,\n2,7,prior,2,0,09,15.0\n",
    "order_products_prior": "order_id,product_id,position,reordered\n1,1,1,0\n2,1,1,1\n2,2,2,0\n",
}


@pytest.fixture
def run(spark, lake, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda name, options: spark)
    monkeypatch.setenv("CARTLAKE_ROOT", lake.settings.root)

    def run_command(*args, status=0):
        assert cli.main(args) == status
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_command


def test_end_to_end_from_csv_load_to_queries(run, tmp_path):
    for table, text in CSV_FILES.items():
        (tmp_path / f"{table}.csv").write_text(text)
    reports = run(
        "load-csv", *(f"{table}={tmp_path}/{table}.csv" for table in CSV_FILES)
    )
    assert [report["rows_after"] for report in reports] == [1, 1, 2, 2, 3]

    jdbc_args = ["--jdbc-url", "jdbc:derby:memory:cli;create=true"]
    run("reload-database", *jdbc_args)
    run("snapshot", *jdbc_args)
    run("bronze")
    inbox = Inbox(tmp_path, PRODUCTS)
    inbox.deliver(envelope(PRODUCTS, "c", (3, "Quark", 1, 1)))
    (routed,) = run("route", "--feed-path", inbox.feed.path)
    run("bronze", "products", "--feed-path", routed["feed_path"])
    assert run("load-silver", "aisles") == [{"table_name": "aisles", "loaded": True}]
    run("silver")
    assert run("load-silver", "orders") == [{"table_name": "orders", "loaded": False}]
    run("gold", "top_products_clean")

    (top_product,) = run("top-products", "--limit", "3", "--department", "dairy")
    assert (top_product["product_name"], top_product["reorder_rate_pct"]) == (
        "Skyr,\nplain",
        50.0,
    )
    query = "SELECT department_id FROM silver.products_clean WHERE product_id = :id"
    assert run("sql", query, "--value", "id=2") == [{"department_id": None}]
    assert run("sql", query, "--value", "id=3") == [{"department_id": 1}]
    run("gold", "top_products_clean", "--include-deleted")
    run("fold")
    unused_silver, _, unused_gold = run("unused-folders", "--keep-versions", "1")
    assert "/silver/aisles_clean/v1-" in unused_silver["path"]
    assert "/gold/top_products_clean/v1-" in unused_gold["path"]


def test_load_fails_unless_bad_records_are_quarantined(run, tmp_path):
    (tmp_path / "aisles.csv").write_text("aisle_id,aisle\n1,a\n1,b\n")
    csv_arg = f"aisles={tmp_path}/aisles.csv"
    assert run("load-csv", csv_arg, status=1)[0]["repeated_keys"] == 1
    (report,) = run("load-csv", csv_arg, "--quarantine")
    assert report["records"] == {"loaded": 1, "repeated_key": 1}


def test_live_tables_and_reports_run_on_multi_table_feed(
    spark, run, tmp_path, monkeypatch
):
    tables = make_edge_case_tables()
    inbox = Inbox(tmp_path, ORDERS)
    inbox.deliver_rows(
        [message for spec in ALL_TABLES for message in tables[spec.feed]]
    )
    monkeypatch.setenv("CARTLAKE_FEED_PATH", inbox.feed.path)
    reports = [*commands.SILVER_REPORTS, *commands.BRONZE_REPORTS]
    run("refresh")
    run("add-columns", "orders", "channel=string")
    run("compact", "orders", "--keep-from", "2025-03-23")
    run("purge", "orders", "--before", "2025-03-09")
    spark.sql("SELECT 2 AS user_id").write.parquet(f"{tmp_path}/requests")
    assert len(run("erase", f"{tmp_path}/requests")) == 4
    run("restore-silver", "orders")
    run("live", *commands.LIVE_TABLES)
    run("report", *reports)

    spark.sql("DROP VIEW silver.orders_clean")
    spark.sql("DROP TABLE bronze.dead_letters")
    run("init")
    assert not spark.table("silver.orders_clean").dropna(subset="channel").isEmpty()
    other_tables = [
        "bronze.dead_letters",
        "bronze.orders",
        "gold.live_department_sales",
    ]
    for name in [*other_tables, *(f"gold.{report}" for report in reports)]:
        assert not spark.table(name).isEmpty(), name


def test_job_accepts_parameters(run, odd_export):
    rows = run("job", "top_products_per_department", odd_export, "--set", "n=1")
    assert {row["place"] for row in rows} == {1}


def test_settings_precedence_is_options_then_environment_then_defaults():
    # The password is a fake test value.
    environment = {
        "CARTLAKE_ROOT": "s3a://lake/",
        "CARTLAKE_GOLD_PATH": "s3a://marts",
        "CARTLAKE_JOIN_SALTS": "8",
        "CARTLAKE_START_FROM": "",
        "CARTLAKE_TRIGGER": "1 minute",
        "CARTLAKE_JDBC_PASSWORD": "not-a-secret",
    }
    settings = Settings.from_env(environment, trigger="5 seconds", join_salts=None)
    assert (settings.join_salts, settings.start_from) == (8, "earliest")
    assert settings.trigger == "5 seconds"
    assert settings.area_path("gold") == "s3a://marts"
    assert settings.area_path("silver") == "s3a://lake/silver"
    assert settings.jdbc_password == "not-a-secret" and "not-a-secret" not in repr(
        settings
    )
    with pytest.raises(ValueError, match="CARTLAKE_ROOT"):
        Settings().area_path("bronze")


def test_session_options_configure_table_format_and_catalog():
    assert Settings().session_options() == {}
    assert Settings(
        table_format="delta", metastore_uris="thrift://host:1"
    ).session_options() == {
        "spark.sql.extensions": "io.delta.sql.DeltaSparkSessionExtension",
        "spark.sql.catalog.spark_catalog": "org.apache.spark.sql.delta.catalog.DeltaCatalog",
        "spark.hadoop.hive.metastore.uris": "thrift://host:1",
        "spark.sql.catalogImplementation": "hive",
    }
