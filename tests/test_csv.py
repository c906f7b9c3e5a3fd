"""CSV scans: quoting, multi-line values, padding and typing."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from starmart.schemas import REVIEWS_COLUMNS
from starmart.sources.csv import read_multiline_csv, read_raw_csv, read_typed_csv, write_csv


def test_multiline_review_round_trip(spark, tmp_path):
    # Made-up review text with a newline, CR LF, a comma, doubled quotes and an emoji.
    message = 'chegou "rápido",\nmas\r\nveio sem manual 🙂'
    rows = [("r1", "o1", "5", None, message, "2017-01-01 00:00:00", " 2017-01-02 10:00:00\t")]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in REVIEWS_COLUMNS))
    path = str(tmp_path / "reviews")
    write_csv(df, path)
    back = read_multiline_csv(spark, path, REVIEWS_COLUMNS).collect()
    assert len(back) == 1
    assert back[0].review_comment_message == message
    assert back[0].review_answer_timestamp == "2017-01-02 10:00:00"
    assert back[0].review_comment_title is None


def test_raw_csv_trims_and_blanks(spark, tmp_path):
    path = tmp_path / "orders.csv"
    path.write_text('order_id,order_status\n" o1\t",delivered\no2,""\n')
    back = sorted(read_raw_csv(spark, str(path), ["order_id", "order_status"]).collect())
    assert [tuple(r) for r in back] == [("o1", "delivered"), ("o2", None)]


def test_typed_csv_casts_and_keeps_order(spark, tmp_path):
    path = tmp_path / "geo.csv"
    path.write_text("zip,lat\n01310, -23.5\n20040,-22.9\n")
    df = read_typed_csv(spark, str(path), [("zip", "string"), ("lat", "double")], keep_order=True)
    rows = df.orderBy("_input_order").collect()
    assert [(r.zip, r.lat) for r in rows] == [("01310", -23.5), ("20040", -22.9)]


def test_typed_csv_rejects_bad_number(spark, tmp_path):
    path = tmp_path / "bad.csv"
    path.write_text("zip,lat\n01310,abc\n")
    with pytest.raises(PySparkException):
        read_typed_csv(spark, str(path), [("zip", "string"), ("lat", "double")]).collect()


def test_warehouse_from_csv_files_twice(spark, tmp_path):
    from starmart.jobs import new_warehouse
    from starmart.plans import load
    from starmart.sources.tables import read_csv_sources, read_sources
    from tests import golden

    folder = golden.write_tables(spark, str(tmp_path / "parquet"))
    csv_root = tmp_path / "csv"
    for name in golden.TABLES:
        write_csv(read_sources(spark, folder).table(name).drop("_input_order"), str(csv_root / name))
    sources = read_csv_sources(spark, str(csv_root))
    wh = new_warehouse(spark)
    results = []
    for _ in range(2):
        load.build_warehouse(spark, sources, wh)
        results.append(golden.normalise(wh.table(wh.warehouse, "fact_sales").orderBy("sale_key").collect()))
    assert results[0] == results[1] == golden.FACT
