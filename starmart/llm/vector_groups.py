"""Near-duplicate vectors within labels, found by a forest of random-projection trees.

1. Copies are gathered first. Vectors that all lie within half the allowed angle of
   one centre are linked with each other, so such a ball travels on as one row, and
   a group of copies of any size costs little more than a single vector.
2. Every tree splits the balls of a label at random planes again and again until its
   leaves are small. Balls close to a plane go to both sides.
3. Within a leaf all balls are compared. If two are so close that all their vectors
   are linked, their sizes say how many links there are; if only some can be, the
   vectors themselves are compared, in blocks. Pairs of all trees are united.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.components import connected_components

TREES = 4
LEAF = 512  # most balls in a leaf
OVERLAP = 0.1  # share of a leaf's extent on each side of a plane that goes to both sides
PIVOTS = 4  # members whose mean a leaf's planes pass through
ROUNDS = 20
DIRECTIONS = 256
WINDOW = 2_048  # neighbours in sort order among which balls are sought
BLOCK = 4_096  # vectors of a ball that are compared at once
CENTRE_SAMPLE = 1_000
MARGIN = 1e-6  # radians; far above rounding errors of angles


def _units(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors as rows of length one, in double precision."""
    values = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    matrix = values.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), -1 if len(vectors) else 0)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


def _directions(dimensions: int) -> np.ndarray:
    return np.random.default_rng(11).normal(size=(DIRECTIONS, dimensions))


# -- balls of copies -----------------------------------------------------------
def _sort_key(centre: np.ndarray) -> Callable[..., Column]:
    """Column of a vector's sides of 32 random planes through ``centre``: alike for near vectors."""

    def sides(vectors: pa.Array) -> pa.Array:
        above = (_units(vectors) - centre) @ _directions(len(centre))[:32].T > 0
        return pa.array(above @ (1 << np.arange(31, -1, -1)), pa.int64())

    sides.__annotations__ = {"vectors": pa.Array, "return": pa.Array}
    return F.arrow_udf(sides, "long")


def _balls(balls: pa.RecordBatch, threshold: float) -> pa.RecordBatch:
    """Name for every given ball the one that takes it in; that one's row describes the whole."""
    units, size, radius = _units(balls["vector"]), balls["size"].to_numpy().copy(), balls["radius"].to_numpy().copy()
    label, ids = balls["label"].dictionary_encode().indices.to_numpy(), balls["ball"].to_numpy()
    near = (units @ units.T >= threshold) & (label[:, None] == label)
    degree, free, into = near.sum(axis=1), np.ones(len(ids), bool), np.arange(len(ids))
    vectors = balls["vector"].to_pylist()
    kept_type = balls["vector"].type.value_type.to_pandas_dtype()
    while len(ids):
        first = int(np.argmax(np.where(free, degree, 0)))
        if not free[first] or degree[first] < 2:
            break
        group = np.flatnonzero(near[first] & free)
        centre = (units[group] * size[group, None]).sum(axis=0).astype(kept_type)
        reach = _angles(units[group] @ (centre.astype(float) / np.linalg.norm(centre.astype(float)))) + radius[group]
        inside = reach <= np.arccos(threshold) / 2 - MARGIN
        taken = group[inside]
        if len(taken) < 2:
            taken = np.array([first])
        else:
            head = taken[np.argmin(ids[taken])]
            into[taken] = head
            vectors[head], size[head], radius[head] = centre.tolist(), size[taken].sum(), reach[inside].max()
        free[taken] = False
        degree = degree - near[:, taken].sum(axis=1)
    heads = into == np.arange(len(ids))
    columns = {
        "member": ids, "ball": ids[into], "label": balls["label"],
        "vector": pa.array([v if h else None for v, h in zip(vectors, heads)], balls["vector"].type),
        "radius": radius, "size": size,
    }
    return pa.RecordBatch.from_pydict(columns)


def _gather(balls: DataFrame, key: Callable[..., Column], threshold: float) -> DataFrame:
    """One pass of :func:`_balls` over neighbours in sort order, as rows of ``member`` and the ball that holds it."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, WINDOW):
                yield _balls(batch.slice(at, WINDOW), threshold)

    kinds = dict(balls.dtypes)
    order = ["label", "key", "ball"]
    ranged = balls.withColumn("key", key("vector")).repartitionByRange(*order).sortWithinPartitions(*order).drop("key")
    schema = f"member long, ball long, label {kinds['label']}, vector {kinds['vector']}, radius double, size long"
    return ranged.mapInArrow(apply, schema).checkpoint()


def balls_of_copies(vectors: DataFrame, threshold: float) -> tuple[DataFrame, DataFrame]:
    """Balls (``ball``, ``label``, ``vector``, ``radius``, ``size``), and the ball of every row (``row``, ``ball``).

    Passes over balls of several vectors go on until none takes in another, so what
    many windows found of one large group comes together.
    """
    sample = vectors.orderBy(F.xxhash64("row")).limit(CENTRE_SAMPLE).select("vector").toArrow()["vector"]
    key = _sort_key(_units(sample).mean(axis=0))
    columns = ["ball", "label", "vector", "radius", "size"]
    found = _gather(vectors.select(F.col("row").alias("ball"), "label", "vector", F.lit(0.0).alias("radius"), F.lit(1).cast("long").alias("size")), key, threshold)
    members = found.select(F.col("member").alias("row"), "ball")
    heads = found.where("member = ball").select(columns)
    balls, several = heads.where("size = 1"), heads.where("size > 1")
    while True:
        found = _gather(several, key, threshold)
        several = found.where("member = ball").select(columns)
        moved = found.where("member <> ball").select(F.col("member").alias("old"), F.col("ball").alias("new"))
        if moved.isEmpty():
            return balls.union(several), members
        members = members.join(moved, F.col("ball") == F.col("old"), "left").select("row", F.coalesce("new", "ball").alias("ball"))


# -- trees -----------------------------------------------------------------------
def _descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Move balls down their tree by ``levels`` random splits of their leaf.

    A plane's direction follows from the node's number; it passes through the mean
    of some of the leaf's members.
    """
    for batch in batches:
        rows = np.arange(batch.num_rows)
        if not len(rows):
            continue
        units, leaf = _units(batch["vector"]), batch["leaf"].to_numpy()
        tree, levels = batch["tree"].to_numpy(), batch["levels"].to_numpy()
        pivots = _units(batch["pivots"].flatten()).reshape(len(rows), PIVOTS, -1)
        pool = _directions(units.shape[1])
        for level in range(levels.max()):
            going = levels[rows] > level
            at = rows[going]
            chosen = pool[((leaf[going] * 0x9E3779B1 + tree[at] * 0x85EBCA6B) >> 7) % DIRECTIONS]
            through = np.einsum("npd,nd->np", pivots[at], chosen)
            above = np.einsum("nd,nd->n", units[at], chosen) - through.mean(axis=1)
            overlap = OVERLAP * np.ptp(through, axis=1)
            left, right = above <= overlap, above >= -overlap
            leaf = np.concatenate((leaf[~going], 2 * leaf[going][left], 2 * leaf[going][right] + 1))
            rows = np.concatenate((rows[~going], at[left], at[right]))
        yield pa.RecordBatch.from_pydict(
            {"ball": batch["ball"].take(pa.array(rows)), "label": batch["label"].take(pa.array(rows)), "tree": tree[rows], "leaf": leaf}
        )


def forest_leaves(balls: DataFrame) -> DataFrame:
    """Leaves of all trees as rows of ``ball``, ``label``, ``tree`` and ``leaf``.

    Leaves with more than ``LEAF`` balls are split on, each round by as many levels as
    their size asks for. A leaf number keeps its path, at most 62 levels.
    """
    place = ["label", "tree", "leaf"]
    kind = dict(balls.dtypes)["label"]
    trees = F.explode(F.array(*[F.lit(k).cast("long") for k in range(TREES)]))
    going = balls.select("ball", "label", "vector", trees.alias("tree"), F.lit(1).cast("long").alias("leaf"))
    done = None
    for _ in range(ROUNDS):
        pivots = F.array(*[F.min_by("vector", F.xxhash64("ball", F.lit(k))) for k in range(PIVOTS)])
        levels = F.greatest(F.ceil(F.log2(F.count("*") / LEAF)), F.lit(0)).cast("long")
        room = F.lit(62) - F.ceil(F.log2(F.first("leaf") + 1)).cast("long")
        nodes = going.groupBy(*place).agg(pivots.alias("pivots"), F.least(levels, room).alias("levels"))
        moved = going.join(nodes, place).mapInArrow(_descend, f"ball long, label {kind}, tree long, leaf long").checkpoint()
        large = moved.groupBy(*place).count().where(F.col("count") > LEAF).select(*place).checkpoint()
        rest = moved.join(large, place, "left_anti").select("ball", *place)
        done = rest if done is None else done.union(rest)
        if large.isEmpty():
            return done
        going = moved.join(large, place, "left_semi").join(balls.select("ball", "vector"), "ball").select("ball", "label", "vector", "tree", "leaf")
    return done.union(going.select("ball", *place))


# -- comparison --------------------------------------------------------------------
def _compare_leaf(threshold: float) -> Callable[[pa.Table], pa.Table]:
    angle = np.arccos(threshold)

    def apply(leaf: pa.Table) -> pa.Table:
        order = np.argsort(leaf["ball"].to_numpy())
        units, ids, radius = _units(leaf["vector"])[order], leaf["ball"].to_numpy()[order], leaf["radius"].to_numpy()[order]
        first, second, whole = [], [], []
        for at in range(0, len(ids), LEAF):
            cosines = units[at : at + LEAF] @ units.T
            both = radius[at : at + LEAF, None] + radius
            some = np.where(both == 0, cosines >= threshold, _angles(cosines) - both <= angle + MARGIN)
            a, b = np.nonzero(some & (ids[at : at + LEAF, None] < ids))
            every = (both[a, b] == 0) | (_angles(cosines[a, b]) + both[a, b] <= angle - MARGIN)
            first.append(ids[at + a]), second.append(ids[b]), whole.append(every)
        return pa.table({"a": np.concatenate(first), "b": np.concatenate(second), "whole": np.concatenate(whole)})

    return apply


def _compare_members(threshold: float) -> Callable[[pa.Table], pa.Table]:
    def apply(blocks: pa.Table) -> pa.Table:
        kinds = pa.schema([("row", pa.int64()), ("links", pa.int64()), ("a", pa.int64()), ("b", pa.int64())])
        left, right = blocks.filter(blocks["of_a"]), blocks.filter(pc.invert(blocks["of_a"]))
        if not len(left) or not len(right):
            return kinds.empty_table()
        linked = _units(left["vector"]) @ _units(right["vector"]).T >= threshold
        rows = np.concatenate((left["row"].to_numpy(), right["row"].to_numpy()))
        links = np.concatenate((linked.sum(axis=1), linked.sum(axis=0)))
        rows, links = rows[links > 0], links[links > 0]
        a, b = left["a"][0].as_py(), left["b"][0].as_py()
        return pa.table({"row": rows, "links": links, "a": np.full(len(rows), a), "b": np.full(len(rows), b)}, kinds)

    return apply


def _links_between_members(pairs: DataFrame, balls: DataFrame, members: DataFrame, vectors: DataFrame, threshold: float) -> DataFrame:
    """Links of single vectors across the given pairs of balls: ``row``, ``links``, ``a``, ``b``.

    A ball's vectors are dealt to blocks of bounded size, and each block of one ball meets
    each of the other.
    """
    blocks = balls.select("ball", F.ceil(F.col("size") / BLOCK).cast("long").alias("blocks"))
    sized = pairs.join(blocks.toDF("a", "a_blocks"), "a").join(blocks.toDF("b", "b_blocks"), "b")

    def side(own: str, other: str) -> DataFrame:
        held = members.withColumnRenamed("ball", own).join(sized, own).join(vectors.select("row", "vector"), "row")
        return held.select(
            "a", "b", F.pmod(F.xxhash64("row"), F.col(f"{own}_blocks")).alias(f"{own}_block"),
            F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}_blocks") - 1)).alias(f"{other}_block"), F.lit(own == "a").alias("of_a"), "row", "vector",
        )

    blocks = side("a", "b").unionByName(side("b", "a")).groupBy("a", "b", "a_block", "b_block")
    return blocks.applyInArrow(_compare_members(threshold), "row long, links long, a long, b long")


def near_vector_groups(rows: DataFrame, id_col: str, vector_col: str, label_col: str, threshold: float) -> DataFrame:
    """Links and group of every row: ``id``, ``links``, ``component_id``.

    Two rows are linked if their labels are equal and the cosine of their vectors is
    at least ``threshold`` (above 0). ``links`` counts a row's linked rows and
    ``component_id`` is the smallest id that links reach, its own included. Rows without
    a label have no links, nor have those whose vector is null, zero, of another length
    than most or holds a null or non-finite component. Rows that occur twice are linked
    like any others; a null id names a group only if it has no other.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists("vector", lambda x: x != 0)
    everything = rows.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector")
    ).withColumn("usable", F.coalesce(usable, F.lit(False))).checkpoint()
    vectors = everything.where("usable").select("row", "label", "vector")
    lengths = vectors.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if lengths is None:
        return everything.select("id", F.lit(0).cast("long").alias("links"), F.col("id").alias("component_id"))
    vectors = vectors.where(F.size("vector") == lengths["length"])

    balls, members = balls_of_copies(vectors, threshold)
    leaves = forest_leaves(balls).join(balls.select("ball", "vector", "radius"), "ball")
    pairs = leaves.groupBy("label", "tree", "leaf").applyInArrow(_compare_leaf(threshold), "a long, b long, whole boolean")
    pairs = pairs.groupBy("a", "b").agg(F.max("whole").alias("whole")).checkpoint()
    between = _links_between_members(pairs.where("not whole"), balls, members, vectors, threshold).checkpoint()

    sizes, whole = balls.select("ball", "size"), pairs.where("whole").select("a", "b")
    others = whole.union(whole.select("b", "a")).toDF("own", "ball").join(sizes, "ball")
    of_balls = others.groupBy(F.col("own").alias("ball")).agg(F.sum("size").alias("others"))
    of_balls = sizes.join(of_balls, "ball", "left").select("ball", (F.col("size") - 1 + F.coalesce("others", F.lit(0))).alias("shared"))
    of_rows = between.groupBy("row").agg(F.sum("links").alias("single"))

    roots = connected_components(whole.union(between.select("a", "b").distinct())).toDF("ball", "root")
    grouped = (
        everything.select("row", "id").join(members, "row", "left").join(of_balls, "ball", "left").join(roots, "ball", "left").join(of_rows, "row", "left")
        .select("row", "id", F.coalesce("root", "ball").alias("root"), (F.coalesce("shared", F.lit(0)) + F.coalesce("single", F.lit(0))).alias("links"))
    )
    least = grouped.where("root is not null").groupBy("root").agg(F.min("id").alias("least"))
    return grouped.join(least, "root", "left").select("id", "links", F.coalesce("least", "id").alias("component_id"))
