"""Prepare a corpus for training: five stages from raw documents to tokens.

Each stage takes (spark, docs, sf_dir), works on every document that the stage
before kept and returns the documents it keeps, with the columns of ``documents``;
the last one returns tokens. ``sf_dir`` is the folder that holds the tables, of which
the benchmark is read. Stages accept null and empty texts, null values in any
column and additional columns, and give an empty result for an empty table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import byte_bpe, contamination, language_id, secrets, simhash
from starmart.llm.jobs import language_model
from starmart.session import scratch_path

LEAST_LANGUAGE_CERTAINTY = 0.4


def _keep(docs: DataFrame, result: Column, condition: Callable[[Column], Column]) -> DataFrame:
    """The rows for which ``condition`` holds on ``result``, which is computed once."""
    joined = docs.select(F.struct("*").alias("doc"), result.alias("result"))
    return joined.where(condition(F.col("result"))).select("doc.*")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose words clearly belong to the corpus's languages, one or several; those without letters go."""
    found = language_id.language_column(F.col("text"), language_model(docs))
    return _keep(docs, found, lambda r: r["certainty"] >= LEAST_LANGUAGE_CERTAINTY)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Rows with equal ids count as one document.
    """
    groups = simhash.near_duplicates(docs, "doc_id", "text")
    kept = groups.where(F.col("id").eqNullSafe(F.col("component_id"))).select("id").distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["id"]), "left_semi")


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = contamination.benchmark_matches(F.col("text"), benchmark, "item_id", "text")
    return _keep(docs, found, lambda r: ~contamination.is_contaminated(r))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets by a mark and bring ``n_chars`` up to date; every document stays."""
    cleaned = docs.select(F.struct("*").alias("doc"), secrets.redacted(F.col("text")).alias("text"))
    columns = {
        "text": F.col("text"),
        "n_chars": F.when(F.col("text") != F.col("doc.text"), F.length("text")).otherwise(F.col("doc.n_chars")),
    }
    kinds = dict(docs.dtypes)
    return cleaned.select(
        *[columns.get(name, F.col(f"doc.`{name}`")).cast(kinds[name]).alias(name) for name in docs.columns]
    )


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    coded = docs.select("doc_id", "lang", "source", "text", byte_bpe.round_trip(F.col("text"), byte_bpe.rank_file()).alias("coded"))
    return coded.select(
        "doc_id",
        "lang",
        "source",
        F.col("coded.ids").alias("tokens"),
        F.size("coded.ids").alias("n_tokens"),
        (F.col("coded.decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias("lossless"),
    )


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("benchmarks", without_benchmarks),
    ("secrets", without_secrets),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each to the stored result of the one before."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
