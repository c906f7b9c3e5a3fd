"""A warehouse loaded from CSV files and found again by folder and name."""

from __future__ import annotations

import pytest

from starmart import jobs
from starmart.__main__ import main
from starmart.schemas import TEXT_SOURCES, TYPED_SOURCES
from starmart.sources.csv import read_raw_csv, write_csv
from starmart.sources.sinks import open_warehouse
from tests import golden


def _csv_files(spark, folder, tables):
    golden.write_tables(spark, f"{folder}/parquet", tables)
    for name in (*TEXT_SOURCES, *TYPED_SOURCES):
        write_csv(spark.read.parquet(f"{folder}/parquet/{name}.parquet"), f"{folder}/csv/{name}")
    return f"{folder}/csv"


def _forget(spark, name):
    """Empty the catalog, as it is in a new session."""
    for namespace in (name, f"{name}_staging"):
        spark.sql(f"DROP DATABASE IF EXISTS {namespace} CASCADE")


def test_later_session_finds_tables_and_views(spark, tmp_path):
    root = str(tmp_path / "warehouses")
    files = _csv_files(spark, str(tmp_path / "all"), golden.TABLES)
    fewer = _csv_files(spark, str(tmp_path / "fewer"), dict(golden.TABLES, order_items=golden.ITEMS[:3]))
    jobs.load_warehouse_from_csv(spark, fewer, root, "shop_a")
    jobs.load_warehouse_from_csv(spark, fewer, root, "shop_b")
    jobs.load_warehouse_from_csv(spark, files, root, "shop_a")
    for name in ("shop_a", "shop_b"):
        _forget(spark, name)
        open_warehouse(spark, root, name)
    assert golden.normalise(spark.table("shop_a.fact_sales").orderBy("sale_key").collect()) == golden.FACT
    assert golden.normalise(spark.table("shop_a.monthly_sales").collect()) == golden.MONTHLY_SALES
    assert spark.table("shop_a_staging.stg_orders").count() == len(golden.ORDERS)
    assert spark.table("shop_b.fact_sales").count() == 3


@pytest.mark.parametrize("text", ["a,b\n1,2\n3\n", "a,b\n1,2\n3,4,5\n", "a\n1\n", "a,c\n1,2\n"])
def test_malformed_files_fail(spark, tmp_path, text):
    path = tmp_path / "rows.csv"
    path.write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_raw_csv(spark, str(path), ["a", "b"]).select("a").collect()


def test_command_line_refreshes_and_updates_a_warehouse(spark, tmp_path, capsys):
    """A faulty delivery is listed, a clean one loaded, and a changed one followed, each in a new session."""
    place = str(tmp_path / "warehouses" / "shop_c")
    # Made up: a price with a decimal comma.
    bad = _csv_files(spark, str(tmp_path / "bad"), dict(golden.TABLES, order_items=[golden.ITEMS[0][:5] + ("12,90", "1.00")]))
    fewer = _csv_files(spark, str(tmp_path / "fewer"), dict(golden.TABLES, order_items=golden.ITEMS[:3]))
    golden.write_tables(spark, str(tmp_path / "all"))
    for job, source in (("refresh_warehouse", [fewer, "--csv"]), ("refresh_warehouse", [bad, "--csv"]), ("update_warehouse", [str(tmp_path / "all")])):
        main([job, *source, "--warehouse", place])
        _forget(spark, "shop_c")
    assert "12,90" in capsys.readouterr().out
    open_warehouse(spark, str(tmp_path / "warehouses"), "shop_c")
    assert golden.normalise(spark.table("shop_c.fact_sales").orderBy("sale_key").collect()) == golden.FACT
    assert golden.normalise(spark.table("shop_c.monthly_sales").collect()) == golden.MONTHLY_SALES
    with pytest.raises(SystemExit):
        main(["refresh_warehouse", fewer])
