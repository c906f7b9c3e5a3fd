"""Results do not depend on the session time zone."""

from __future__ import annotations

from starmart import jobs


def test_durations_ignore_daylight_saving(spark, data_root):
    sf = str(data_root / "sf0.01")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = {
            "processing": sorted(jobs.order_processing_times(spark, sf).collect()),
            "answers": sorted(jobs.review_answer_times(spark, sf).collect()),
            "fact": sorted(jobs.build_sales_fact(spark, sf).collect()),
        }
        # Sao Paulo observed daylight saving during the years the orders cover.
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        local = {
            "processing": sorted(jobs.order_processing_times(spark, sf).collect()),
            "answers": sorted(jobs.review_answer_times(spark, sf).collect()),
            "fact": sorted(jobs.build_sales_fact(spark, sf).collect()),
        }
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert utc == local
