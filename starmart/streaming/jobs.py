"""Streaming loads and marts over raw files landing in a folder.

Each job reads Parquet files as they land (``readStream``), keeps its progress
in a checkpoint folder and writes through an exactly-once sink, so it can be
stopped and restarted at any point without losing or repeating rows. By
default jobs use ``availableNow`` triggers: each start processes what has
landed and stops, which suits scheduled runs. After
:func:`run_continuously` they start with a processing-time trigger and return
the running query instead.

No job drops late rows: there are no watermarks, and where state is kept it is
bounded by the calendar (one row per day) or lives in the output tables
instead of the state store.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from starmart.functions import dates
from starmart.plans import marts
from starmart.plans.fact import late_flag, typed_items, typed_orders, typed_reviews
from starmart.plans.staging import stage
from starmart.schemas import ORDER_ITEMS_COLUMNS, ORDERS_COLUMNS, REVIEWS_COLUMNS


def text_schema(columns) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def read_landing(spark: SparkSession, landing: str, columns, files_per_batch: int | None = None) -> DataFrame:
    """Stream of raw text rows from Parquet files landing in ``landing``."""
    reader = spark.readStream.schema(text_schema(columns))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


# Trigger interval of jobs started to run continuously.
CONTINUOUS_INTERVAL = "1 minute"
_continuous = threading.local()


def run_continuously(enabled: bool = True) -> None:
    """Make streaming jobs started from this thread keep running (``True``) or
    process what has landed and stop (``False``, the default)."""
    _continuous.enabled = enabled


def _run(writer, checkpoint: str) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if getattr(_continuous, "enabled", False):
        return writer.trigger(processingTime=CONTINUOUS_INTERVAL).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


# -- staging ------------------------------------------------------------------
def stream_stage_orders(spark: SparkSession, landing: str, sink: str, checkpoint: str) -> StreamingQuery:
    """Append newly landed order rows, trimmed and blank-as-NULL, to the staging folder.

    The Parquet sink commits each micro-batch through its metadata log, so a
    restart resumes exactly where the last committed batch ended.
    """
    staged = stage(read_landing(spark, landing, ORDERS_COLUMNS), ORDERS_COLUMNS)
    return _run(staged.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint)


def read_staged_stream(spark: SparkSession, sink: str) -> DataFrame:
    """Rows committed by a streaming staging job (only committed batches are read)."""
    return spark.read.parquet(sink)


# -- daily deliveries -------------------------------------------------------------
def stream_daily_deliveries(spark: SparkSession, landing: str, sink: str, checkpoint: str) -> StreamingQuery:
    """Delivered and late orders per delivery day, from orders arriving in any order.

    A streaming aggregation without watermark keeps one state row per day,
    which the calendar bounds. Each micro-batch writes the complete daily
    table into its own ``batch`` partition, committed atomically; readers use
    the newest partition, and replaying a batch rewrites the same partition.
    """
    orders = typed_orders(stage(read_landing(spark, landing, ORDERS_COLUMNS), ORDERS_COLUMNS))
    daily = (
        orders.filter(F.col("delivered_at").isNotNull())
        .groupBy(F.to_date("delivered_at").alias("delivery_date"))
        .agg(
            F.count(F.lit(1)).alias("delivered"),
            F.count_if(late_flag("delivered_at", "estimated_at")).alias("late"),
        )
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch")
            .parquet(sink)
        )

    return _run(daily.writeStream.outputMode("complete").foreachBatch(write), checkpoint)


def read_daily_deliveries(spark: SparkSession, sink: str) -> DataFrame:
    """The daily table of the newest committed batch."""
    written = spark.read.parquet(sink)
    newest = written.agg(F.max("batch")).first()[0]
    return written.filter(F.col("batch") == newest).select("delivery_date", "delivered", "late")


# -- review scores ----------------------------------------------------------------
def stream_review_scores(spark: SparkSession, landing: str, sink: str, checkpoint: str) -> StreamingQuery:
    """Per micro-batch, the highest score of each reviewed order, appended to ``sink``.

    The maximum is idempotent and order-free, so each batch is reduced on its
    own (a partial aggregate) and written to its own ``batch`` partition; a
    replayed batch overwrites that partition with the same rows. Readers take
    the maximum over all batches, so a review that arrives months late still
    raises its order's score.
    """
    reviews = typed_reviews(stage(read_landing(spark, landing, REVIEWS_COLUMNS), REVIEWS_COLUMNS))
    scores = reviews.select("order_id", "review_score")

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.groupBy("order_id")
            .agg(F.max("review_score").alias("review_score"))
            .withColumn("batch", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch")
            .parquet(sink)
        )

    return _run(scores.writeStream.foreachBatch(write), checkpoint)


def current_review_scores(spark: SparkSession, sink: str) -> DataFrame:
    """Each order's highest review score over every batch written so far."""
    return spark.read.parquet(sink).groupBy("order_id").agg(F.max("review_score").alias("review_score"))


def review_vs_delivery_live(fact_without_reviews: DataFrame, scores: DataFrame) -> DataFrame:
    """The review-versus-delivery mart over the fact and the streamed scores."""
    return marts.review_vs_delivery(fact_without_reviews.join(scores, "order_id", "left"))


# -- monthly sales from two streams ----------------------------------------------------
def stream_order_lines(
    spark: SparkSession, orders_landing: str, items_landing: str, sink: str, checkpoint: str
) -> StreamingQuery:
    """Join streamed items to streamed orders on ``order_id`` and append the matches.

    Either side may arrive first, however long before the other, so the join
    keeps both sides in its state store with no watermark; state grows with
    the order and item count (use the RocksDB state store at scale). Each
    matched item is emitted once, through the exactly-once Parquet sink.
    """
    orders = typed_orders(stage(read_landing(spark, orders_landing, ORDERS_COLUMNS), ORDERS_COLUMNS)).select(
        "order_id", "purchased_at"
    )
    items = typed_items(stage(read_landing(spark, items_landing, ORDER_ITEMS_COLUMNS), ORDER_ITEMS_COLUMNS)).select(
        F.col("order_id").alias("item_order_id"), "item_no", "price"
    )
    lines = items.join(orders, F.col("item_order_id") == F.col("order_id"), "inner").select(
        "order_id",
        "item_no",
        dates.date_key("purchased_at").alias("purchase_date_key"),
        "price",
    )
    return _run(lines.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint)


def monthly_sales_live(spark: SparkSession, sink: str) -> DataFrame:
    """Monthly sales over the order lines matched so far."""
    return marts.monthly_sales(spark.read.parquet(sink))
