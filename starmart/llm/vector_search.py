"""Nearest neighbours by inner product with multi-index hashing.

Vectors get short binary codes: the signs of their coordinates after a rotation
learned to keep neighbours alike. A code is cut into bytes, and each byte has an
index of its own. Two codes that differ in at most r bits differ in at most r / m
bits in one of their m bytes, so probing every byte's index around the query's byte
finds all codes within the radius. What is found is ranked by the exact inner
product.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FIT_VECTORS = 10_000
FIT_QUERIES = 200
FIT_RECALL = 0.98
SHARD_BYTES = 32 << 20
QUERIES_AT_ONCE = 2_000


@dataclass
class BinaryCodes:
    """A learned rotation and the radius that holds most true neighbours."""

    largest_norm: float
    rotation: np.ndarray  # (dimensions + 1, bits)
    radius: int

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors with one more coordinate that gives all the same length.

        Queries have 0 there, so the order by angle is the order by inner product.
        """
        rest = np.sqrt(np.maximum(self.largest_norm**2 - (vectors**2).sum(axis=1), 0))
        return np.column_stack((vectors, rest))

    def encode(self, vectors: np.ndarray, queries: bool = False) -> np.ndarray:
        """Codes as rows of bytes."""
        lifted = np.column_stack((vectors, np.zeros(len(vectors)))) if queries else self.lifted(vectors)
        return np.packbits(lifted @ self.rotation > 0, axis=1)


def differing_bits(codes: np.ndarray, code: np.ndarray) -> np.ndarray:
    return np.bitwise_count(codes ^ code).sum(axis=-1, dtype=np.int64)


def fit(sample: np.ndarray, largest_norm: float, neighbours: int, rounds: int = 30) -> BinaryCodes:
    """Learn codes from a sample: principal axes, then the rotation that best fits them to their signs.

    The radius is the distance within which the sample's true neighbours lie. In the
    whole data neighbours are nearer than in a sample, so it errs on the wide side.
    """
    codes = BinaryCodes(largest_norm, np.zeros((sample.shape[1] + 1, 0)), 0)
    lifted = codes.lifted(sample)
    bits = max(8, 8 * (lifted.shape[1] // 8))
    axes = np.linalg.eigh(lifted.T @ lifted)[1][:, ::-1][:, :bits]
    axes = np.pad(axes, ((0, 0), (0, bits - axes.shape[1])))
    turn = np.linalg.qr(np.random.default_rng(0).normal(size=(bits, bits)))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(lifted @ axes @ turn > 0, 1.0, -1.0).T @ (lifted @ axes))
        turn = (left @ right).T
    codes.rotation = axes @ turn
    own, asked = codes.encode(sample), codes.encode(sample[:FIT_QUERIES], queries=True)
    distances = []
    for k, code in enumerate(asked):
        products = sample @ sample[k]
        products[k] = -np.inf
        distances.append(differing_bits(own[np.argsort(-products)[:neighbours]], code))
    codes.radius = int(np.quantile(np.concatenate(distances), FIT_RECALL)) + 1 if distances else bits
    return codes


class ByteIndexes:
    """One index for each byte of the codes: which rows have which value there."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.rows = [np.argsort(column, kind="stable") for column in codes.T]
        self.ends = [np.cumsum(np.bincount(column, minlength=256)) for column in codes.T]
        self.bits = np.bitwise_count(np.arange(256, dtype=np.uint8))

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Rows whose code differs from ``code`` in at most ``radius`` bits."""
        found = np.zeros(len(self.codes), bool)
        values = np.arange(256)
        near = values[self.bits <= radius // len(code)]
        for byte, rows, ends in zip(code, self.rows, self.ends):
            probed = near ^ int(byte)
            stops = ends[probed]
            counts = stops - np.where(probed > 0, ends[probed - 1], 0)
            found[rows[np.arange(counts.sum()) + np.repeat(stops - np.cumsum(counts), counts)]] = True
        rows = np.flatnonzero(found)
        return rows[differing_bits(self.codes[rows], code) <= radius]


def _search_shard(codes: BinaryCodes, neighbours: int):
    def matrix(table: pa.Table) -> np.ndarray:
        return table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(table), -1)

    def apply(queries: pa.Table, shard: pa.Table) -> pa.Table:
        found = {"query_id": [], "id": [], "score": []}
        if len(queries) and len(shard):
            vectors, ids = matrix(shard), shard["id"].to_numpy()
            index, asked = ByteIndexes(codes.encode(vectors)), matrix(queries)
            for query_id, query, code in zip(queries["id"].to_pylist(), asked, codes.encode(asked, queries=True)):
                radius, others = codes.radius, int((ids != query_id).sum())
                while True:
                    rows = index.within(code, radius)
                    rows = rows[ids[rows] != query_id]
                    if len(rows) >= min(neighbours, others):
                        break
                    radius += len(code)
                products = vectors[rows] @ query
                if len(rows) > neighbours:  # rank exactly what rounding could bring among the nearest
                    least = np.partition(products, -neighbours)[-neighbours]
                    rows = rows[products >= least - 1e-9 * codes.largest_norm * np.linalg.norm(query)]
                products = (vectors[rows] * query).sum(axis=1)
                best = np.lexsort((ids[rows], -products))[:neighbours]
                found["query_id"] += [query_id] * len(best)
                found["id"] += ids[rows[best]].tolist()
                found["score"] += products[best].tolist()
        return pa.table(found, pa.schema([("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.float64())]))

    return apply


def usable_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Rows as ``id`` and ``vector``, without null ids and null, zero or non-finite vectors."""
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"))
    return rows.where(F.col("id").isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists("vector", lambda x: x != 0))


def nearest(rows: DataFrame, is_query: str, id_col: str, vector_col: str, neighbours: int = 20) -> DataFrame:
    """For each row that fits the condition ``is_query`` on ``id`` its nearest other rows.

    Returns ``query_id``, ``rank`` from 1, ``id`` and ``score``, the inner product; ties
    go to the smaller id. The rows are dealt to shards of bounded size and the
    queries to blocks, and every block is searched in every shard. Of equal vectors
    only the ``neighbours + 1`` with the smallest ids can be among the nearest, so a
    vector that many rows share doesn't grow a shard. Vectors of another length
    than most take no part.
    """
    vectors = usable_vectors(rows, id_col, vector_col).withColumn("norm", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)))
    sizes = vectors.groupBy(F.size("vector").alias("size")).agg(
        F.count("*").alias("rows"), F.max("norm").alias("norm"), F.count_if(F.expr(is_query)).alias("queries")
    )
    most = sizes.orderBy(F.desc("rows"), "size").first()
    if most is None:
        return vectors.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), "id", F.col("norm").alias("score")).limit(0)
    vectors = vectors.where(F.size("vector") == most["size"]).select("id", "vector")
    sample = vectors.orderBy(F.xxhash64("id")).limit(FIT_VECTORS).select("vector").toArrow()["vector"].combine_chunks()
    codes = fit(sample.flatten().to_numpy().reshape(len(sample), -1), most["norm"], neighbours)

    shards = -(-most["rows"] * most["size"] * 8 // SHARD_BYTES)
    blocks = max(1, -(-most["queries"] // QUERIES_AT_ONCE))
    copies = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    candidates = vectors.withColumn("copy", copies).where(F.col("copy") <= neighbours + 1).select(
        "id", "vector", F.pmod(F.xxhash64("id"), F.lit(shards)).alias("shard"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    )
    asked = vectors.where(is_query).select(
        "id", "vector", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"),
        F.pmod(F.xxhash64("id", F.lit("block")), F.lit(blocks)).cast("int").alias("block"),
    )
    found = (
        asked.groupBy("shard", "block")
        .cogroup(candidates.groupBy("shard", "block"))
        .applyInArrow(_search_shard(codes, neighbours), "query_id long, id long, score double")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.select("query_id", rank.alias("rank"), "id", "score").where(F.col("rank") <= neighbours)
