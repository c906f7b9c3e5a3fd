"""Ready-to-run text jobs over a folder of source tables.

Every function takes a session and the folder with the tables ``documents``,
``labels``, ``benchmark``, ``pages`` and ``embeddings`` as ``{name}.parquet``, applies
one operator to its whole table and returns one row for each record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import byte_bpe, contamination, html_text, language_id, repeats, secrets, shards, simhash, toxicity, vector_groups, vector_search

SHARDS = 16


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(id_col: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to the fold kept from training, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold, F.lit(False))


def sha256_hex(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def language_model(docs: DataFrame) -> language_id.LanguageModel:
    """A model of the languages in ``lang``, from the documents outside the held-out fold."""
    return language_id.train(language_id.training_sample(docs.where(~held_out("doc_id", 3, 1)), "doc_id", "text", "lang"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, with the mean probability of its words."""
    docs = _table(spark, folder, "documents")
    found = language_id.language_column(F.col("text"), language_model(docs))
    return docs.select("doc_id", held_out("doc_id", 3, 1).alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.language").alias("lang_pred"), F.col("found.score").alias("score")
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Length and digests of every document's tokens and of the text they decode to."""
    coded = byte_bpe.round_trip(F.col("text"), byte_bpe.rank_file())
    return _table(spark, folder, "documents").select("doc_id", coded.alias("coded")).select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        sha256_hex(F.array_join(F.col("coded.ids").cast("array<string>"), " ")).alias("ids_sha256"),
        sha256_hex(F.col("coded.decoded")).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document consists of 200-byte strings that also occur elsewhere."""
    spans = F.col("spans")
    return repeats.repeated_spans(_table(spark, folder, "documents"), "doc_id", "text").select(
        F.col("id").alias("doc_id"),
        F.octet_length("text").cast("long").alias("n_bytes"),
        F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]).alias("n_removed"),
        F.size(spans).cast("long").alias("n_spans"),
        sha256_hex(repeats.without_spans(F.col("text"), spans)).alias("kept_sha256"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth embedding."""
    found = vector_search.nearest(_table(spark, folder, "embeddings"), "id % 20 = 0", "vec_id", "embedding")
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of nearly equal size in bytes, contiguous by id."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return shards.balanced_shards(rows, "doc_id", "size", SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels").select("doc_id", "toxic")
    sample = toxicity.training_sample(docs, labels.where(~held_out("doc_id", 5, 0)), "doc_id", "text", "toxic")
    model = toxicity.train(sample)
    score = toxicity.toxicity_column(F.col("text"), model)
    return docs.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), "doc_id", "text").select(
        F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"
    )


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every embedding, among those of its label with a cosine of 0.93 or more."""
    found = vector_groups.near_vector_groups(_table(spark, folder, "embeddings"), "vec_id", "embedding", "label", 0.93)
    return found.select(
        F.col("id").alias("vec_id"), F.col("links").alias("n_links"), "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept")
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_main_text(_table(spark, folder, "pages"), "page_id", "url", "html").select(
        F.col("id").alias("page_id"), "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Number and places of secrets in every document."""
    found = _table(spark, folder, "documents").select("doc_id", secrets.secret_spans(F.col("text")).alias("found"))

    def number(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        number("assign").alias("n_assign"),
        number("access").alias("n_access"),
        number("hex").alias("n_hex"),
        sha256_hex(secrets.span_list(F.filter("found", lambda s: s["kind"] != "literal"))).alias("base_sha256"),
        secrets.span_list(F.col("found")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in every document, and whether they make up a twentieth of its words."""
    found = contamination.benchmark_matches(F.col("text"), _table(spark, folder, "benchmark"), "item_id", "text")
    return _table(spark, folder, "documents").select("doc_id", found.alias("found")).select(
        "doc_id",
        F.col("found.n_words").alias("n_words"),
        contamination.hit_words(F.col("found")).alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        sha256_hex(F.array_join("found.items", ",")).alias("items_sha256"),
        contamination.is_contaminated(F.col("found")).alias("contaminated"),
    )
