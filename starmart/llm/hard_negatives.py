"""Hard negatives: rows of another label that are nearly as close to an anchor as its own kind.

Rows are numbered along a Hilbert curve, so that consecutive rows lie close together, and
stored as Parquet blocks of consecutive rows. Each block's smallest and largest value in every
dimension bound the inner product of an anchor with any row in it. An anchor looks for
rows whose score lies in certain windows, and only blocks whose bounds meet a window are read.
The search is exact.

Three searches follow each other: an anchor's own neighbourhood shows how close its nearest
rows of the same label are at least; all blocks that may hold closer ones give its positives;
and every positive's score sets the window in which its negatives lie.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.keys import number_ranged, range_checkpoint
from starmart.session import scratch_path

CURVE_BITS = 4  # for each dimension
BLOCK_ROWS = 4_096
BLOCKS_AT_ONCE = 32  # blocks that one task reads for its anchors, and whose anchors search together
ZONES_AT_ONCE = 1 << 16
ANCHORS_AT_ONCE = 512
EVERY_SCORE = 1 << 62
LARGEST_VALUE = 1 << 23  # inner products stay exact in double precision


def hilbert_keys(cells: np.ndarray, bits: int) -> list[bytes]:
    """Positions along the Hilbert curve through a grid with ``bits`` bits a side, as strings that sort by it."""
    axes = cells.T.astype(np.int64).copy()
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for axis in axes:
            inside = (axis >> bit & 1).astype(bool)
            exchanged = np.where(inside, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(inside, below, exchanged)
            axis ^= exchanged
    for k in range(1, len(axes)):
        axes[k] ^= axes[k - 1]
    turned = np.zeros_like(axes[-1])
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    axes ^= turned
    steps = np.concatenate([axes >> bit & 1 for bit in range(bits - 1, -1, -1)])
    return [row.tobytes() for row in np.packbits(steps.astype(np.uint8), axis=0).T]


def _values(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy(zero_copy_only=False)


def _curve_key(least: int, most: int) -> Column:
    def keys(vectors: pa.Array) -> pa.Array:
        if not len(vectors):
            return pa.array([], pa.binary())
        values = _values(vectors).reshape(len(vectors), -1).astype(float)
        cells = (values - least) * (1 << CURVE_BITS) / (most - least + 1)
        return pa.array(hilbert_keys(cells.astype(np.int64), CURVE_BITS), pa.binary())

    keys.__annotations__ = {"vectors": pa.Array, "return": pa.Array}
    return F.arrow_udf(keys, "binary")("vector")


def _pack(rows: pa.Table) -> pa.Table:
    """The rows of a block as one row of lists, with the extremes of every dimension."""
    vectors = _values(rows["vector"]).reshape(len(rows), -1)
    lists = {"low": pa.array(vectors.min(axis=0)), "high": pa.array(vectors.max(axis=0))}
    lists |= {name: rows[name].combine_chunks() for name in ("place", "id", "label")} | {"vector": pa.array(vectors.ravel())}
    return pa.table({"block": rows["block"][:1]} | {k: pa.ListArray.from_arrays([0, len(v)], v) for k, v in lists.items()})


def _bounds(anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and largest inner product of every anchor with vectors between ``low`` and ``high``."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    return up @ low.T + down @ high.T, up @ high.T + down @ low.T


def _anchor_arrays(anchors: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vectors, and lower and upper ends of every anchor's windows (missing windows are empty)."""
    ends = [anchors[name].to_pylist() for name in ("least", "most")]
    windows = max(map(len, ends[0]))
    least, most = (np.array([e + [empty] * (windows - len(e)) for e in side]) for side, empty in zip(ends, (1, 0)))
    return _values(anchors["vector"]).reshape(len(anchors), -1).astype(float), least, most


def _choose_blocks(anchors: pa.Table, zones: pa.Table) -> pa.Table:
    """The blocks that may hold a row within a window of any anchor."""
    needed = np.zeros(len(zones), bool)
    if len(anchors) and len(zones):
        vectors, least, most = _anchor_arrays(anchors)
        low, high = (_values(zones[name]).reshape(len(zones), -1).astype(float) for name in ("low", "high"))
        for at in range(0, len(anchors), ANCHORS_AT_ONCE):
            part = slice(at, at + ANCHORS_AT_ONCE)
            bottom, top = _bounds(vectors[part], low, high)
            for a, b in zip(least[part].T, most[part].T):
                needed |= ((top >= a[:, None]) & (bottom <= b[:, None]) & (a <= b)[:, None]).any(axis=0)
    return pa.table({"block": zones["block"].filter(pa.array(needed)), "batch": zones["batch"].filter(pa.array(needed))})


def _read_blocks(same_label: bool, wanted: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The ``wanted`` best rows of the given blocks in every window of every anchor."""
    kinds = pa.schema([("anchor", pa.int64()), ("window", pa.int32()), ("id", pa.int64()), ("score", pa.int64())])

    def apply(anchors: pa.Table, blocks: pa.Table) -> pa.Table:
        if not len(anchors) or not len(blocks):
            return kinds.empty_table()
        vectors, least, most = _anchor_arrays(anchors)
        places, labels, found = anchors["place"].to_numpy(), np.array(anchors["label"].to_pylist()), []
        read = []
        for block in range(len(blocks)):
            row = {name: blocks[name][block].values for name in ("place", "id", "label", "vector")}
            members = row["vector"].to_numpy().reshape(len(row["id"]), -1).astype(float)
            read.append((members, row["place"].to_numpy(), row["id"].to_numpy(), np.array(row["label"].to_pylist())))
        for at in range(0, len(anchors), ANCHORS_AT_ONCE):
            part = slice(at, at + ANCHORS_AT_ONCE)
            floor, best = least[part].copy(), [(np.zeros((3, 0), np.int64)) for _ in range(least.shape[1])]
            for members, member_places, ids, member_labels in read:
                scores = (vectors[part] @ members.T).astype(np.int64)
                fitting = (labels[part, None] == member_labels) == same_label
                fitting &= places[part, None] != member_places
                for w, kept in enumerate(best):
                    rows, columns = np.nonzero(fitting & (scores >= floor[:, w, None]) & (scores <= most[part, w, None]))
                    if not len(rows):
                        continue
                    kept = np.concatenate((kept, (rows, scores[rows, columns], ids[columns])), axis=1)
                    kept = kept[:, np.lexsort((kept[2], -kept[1], kept[0]))]
                    rank = np.arange(kept.shape[1]) - np.searchsorted(kept[0], kept[0])
                    last = rank == wanted - 1
                    floor[kept[0][last], w] = kept[1][last]
                    best[w] = kept[:, rank < wanted]
            for w, (rows, scores, ids) in enumerate(best):
                found.append(pa.table([places[part][rows], np.full(len(rows), w, np.int32), ids, scores], kinds))
        return pa.concat_tables(found)

    return apply


class CurveBlocks:
    """Rows (``place``, ``id``, ``label``, ``vector``) stored as blocks along the curve."""

    def __init__(self, numbered: DataFrame):
        spark, label = numbered.sparkSession, dict(numbered.dtypes)["label"]
        path = scratch_path(spark, "curve-blocks")
        schema = f"block long, low array<int>, high array<int>, place array<long>, id array<long>, label array<{label}>, vector array<int>"
        placed = numbered.withColumn("block", F.floor(F.col("place") / BLOCK_ROWS)).repartitionByRange("block")
        placed.groupBy("block").applyInArrow(_pack, schema).write.parquet(path)
        self.stored = spark.read.schema(schema).parquet(path)
        self.count = self.stored.count()

    def search(self, anchors: DataFrame, same_label: bool, wanted: int, nearby: bool = False) -> DataFrame:
        """The ``wanted`` highest scores in every anchor's windows: ``place`` of the anchor, ``window``, ``rank``, ``id``, ``score``.

        ``least`` and ``most`` of ``anchors`` are arrays with the ends of their windows.
        With ``nearby`` only the blocks around an anchor are searched.
        """
        batches = -(-self.count // BLOCKS_AT_ONCE)
        batch = F.floor(F.col("place") / (BLOCK_ROWS * BLOCKS_AT_ONCE))
        anchors = anchors.select(batch.alias("batch"), "place", "label", "vector", "least", "most")
        if nearby:
            needed = self.stored.select("block", F.floor(F.col("block") / BLOCKS_AT_ONCE).alias("batch"))
        else:
            zones = self.stored.select(
                "block", "low", "high", F.floor(F.col("block") / ZONES_AT_ONCE).alias("part"),
                F.explode(F.sequence(F.lit(0).cast("long"), F.lit(batches - 1).cast("long"))).alias("batch"),
            )
            needed = self._meet(anchors, zones, ZONES_AT_ONCE, _choose_blocks, "block long, batch long")
        blocks = self.stored.join(needed, "block").withColumn("part", F.floor(F.col("block") / BLOCKS_AT_ONCE))
        found = self._meet(anchors, blocks, BLOCKS_AT_ONCE, _read_blocks(same_label, wanted), "anchor long, window int, id long, score long")
        rank = F.row_number().over(Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id"))
        return found.select(F.col("anchor").alias("place"), "window", rank.alias("rank"), "id", "score").where(F.col("rank") <= wanted)

    def _meet(self, anchors: DataFrame, parts: DataFrame, size: int, work: Callable, schema: str) -> DataFrame:
        """Run ``work`` for every batch of anchors with every part of the blocks that is given for it."""
        last = (self.count - 1) // size
        dealt = anchors.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(last).cast("long"))))
        return dealt.groupBy("batch", "part").cogroup(parts.groupBy("batch", "part")).applyInArrow(work, schema)


def _floor_percent(score: Column, percent: int) -> Column:
    """``percent`` per cent of a whole number, rounded down."""
    hundredfold = score * percent
    return ((hundredfold - F.pmod(hundredfold, F.lit(100))) / 100).cast("long")


def whole_vectors(rows: DataFrame, id_col: str, vector_col: str, label_col: str, scale: int) -> DataFrame:
    """Rows as ``id``, ``label`` and ``vector``, each component times ``scale`` and rounded down.

    Rows without id or label and those whose vector is null, empty or has null or non-finite
    components are left out.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector"))
    usable = rows.where("id is not null and label is not null and size(vector) > 0").where(finite)
    return usable.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("int")))


def hard_negatives(
    rows: DataFrame, id_col: str, vector_col: str, label_col: str, is_anchor: str,
    positives: int = 5, negatives: int = 10, percent: tuple[int, int] = (30, 90), scale: int = 256,
) -> DataFrame:
    """For every anchor and each of its nearest rows of the same label, the nearest rows of other labels within reach.

    Anchors fit the condition ``is_anchor`` on ``id``. A score is the inner product of
    :func:`whole_vectors`. A negative's score lies within ``percent`` of the positive's. Returns ``anchor_id``,
    ``positive_id``, ``rank`` from 1, ``negative_id`` and both scores; higher scores come first,
    ties by smaller id. A row that occurs twice counts as two rows. Vectors of another length
    than most take no part.
    """
    vectors = whole_vectors(rows, id_col, vector_col, label_col, scale)
    extent = vectors.groupBy(F.size("vector").alias("length")).agg(
        F.count("*").alias("rows"), F.min(F.array_min("vector")).alias("least"), F.max(F.array_max("vector")).alias("most")
    ).orderBy(F.desc("rows"), "length").first()
    if extent is None:
        names = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
        return rows.sparkSession.createDataFrame([], names)
    if max(-extent["least"], extent["most"]) > LARGEST_VALUE:
        raise ValueError(f"components times {scale} must not exceed {LARGEST_VALUE}")
    vectors = vectors.where(F.size("vector") == extent["length"])
    ordered = range_checkpoint(vectors.withColumn("key", _curve_key(extent["least"], extent["most"])), ["key", "id"])
    numbered = number_ranged(ordered, "place", 0).drop("key")
    blocks, anchors = CurveBlocks(numbered), numbered.where(is_anchor)

    whole = anchors.withColumns({"least": F.array(F.lit(-EVERY_SCORE)), "most": F.array(F.lit(EVERY_SCORE))})
    near = blocks.search(whole, True, positives, nearby=True).where(F.col("rank") == positives).select("place", F.col("score").alias("reached"))
    least = F.array(F.coalesce("reached", F.lit(-EVERY_SCORE)))
    found = blocks.search(whole.join(near, "place", "left").withColumn("least", least), True, positives).checkpoint()

    window = F.struct("rank", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    windows = found.groupBy("place").agg(F.array_sort(F.collect_list(window)).alias("positives"))
    low, high = percent
    asked = anchors.join(windows, "place").withColumns({
        "least": F.transform("positives", lambda p: -_floor_percent(-p["positive_score"], low)),
        "most": F.transform("positives", lambda p: _floor_percent(p["positive_score"], high)),
    })
    mined = blocks.search(asked, False, negatives)
    named = anchors.select("place", F.col("id").alias("anchor_id")).join(windows, "place")
    positive = F.element_at("positives", F.col("window") + 1)
    return mined.join(named, "place").select(
        "anchor_id", positive["positive_id"].alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        positive["positive_score"].alias("positive_score"), F.col("score").alias("negative_score"),
    )
