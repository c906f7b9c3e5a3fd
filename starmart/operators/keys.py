"""Dense surrogate keys and unknown members.

A global ``row_number()`` would run in a single task. Instead rows are range
partitioned on the natural key and sorted within each partition; the result is
checkpointed so the sampled range bounds cannot change between the jobs that
count and number the rows. Each row's key is then the number of rows in earlier
partitions plus its position in its own partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.session import checkpoint_root

# monotonically_increasing_id() keeps the partition index in its upper 31 bits
# and the row position within the partition in its lower 33 bits.
_POSITION_BITS = 33
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def range_checkpoint(df: DataFrame, order_by: Sequence[str], num_partitions: int | None = None) -> DataFrame:
    """Range partition on ``order_by``, sort each partition and checkpoint.

    Without ``num_partitions`` adaptive execution sizes the partitions from
    the measured data (merging only neighbouring ranges, so the order holds);
    a small dimension becomes one partition and a large fact many. The
    checkpoint lives in the session's shared checkpoint folder and cuts the
    lineage, so later jobs see exactly the same partitions and row order even
    if executors are lost.
    """
    checkpoint_root(df.sparkSession)
    cols = [F.col(c) for c in order_by]
    parted = df.repartitionByRange(num_partitions, *cols) if num_partitions else df.repartitionByRange(*cols)
    return parted.sortWithinPartitions(*cols).checkpoint(eager=True)


def number_ranged(ranged: DataFrame, key: str, start: int = 1) -> DataFrame:
    """Number the rows of a :func:`range_checkpoint` result ``start, start+1, ...``.

    Only one count per partition reaches the driver, so its size is bounded by
    the partition count, not by the data.
    """
    return number_ranged_with_count(ranged, key, start)[0]


def number_ranged_with_count(ranged: DataFrame, key: str, start: int = 1) -> tuple[DataFrame, int]:
    """Like :func:`number_ranged`, also returning the number of rows numbered."""
    mid = F.monotonically_increasing_id()
    parts = ranged.select(F.shiftright(mid, _POSITION_BITS).cast("int").alias("_part"))
    counts = dict(parts.groupBy("_part").count().collect())
    return _number_with_counts(ranged, key, counts, start)


def _number_with_counts(ranged: DataFrame, key: str, counts: Mapping[int, int], start: int) -> tuple[DataFrame, int]:
    mid = F.monotonically_increasing_id()
    positioned = ranged.withColumn("_part", F.shiftright(mid, _POSITION_BITS).cast("int")).withColumn(
        "_pos", mid.bitwiseAND(F.lit(_POSITION_MASK))
    )
    offsets: list[int] = []
    running = start
    for part in range(max(counts) + 1 if counts else 0):
        offsets.append(running)
        running += counts.get(part, 0)
    total = running - start
    if not offsets:
        return positioned.withColumn(key, F.lit(None).cast("long")).drop("_part", "_pos"), 0
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), F.col("_part") + 1)
    return positioned.withColumn(key, (offset + F.col("_pos")).cast("long")).drop("_part", "_pos"), total


def add_surrogate_key(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    start: int = 1,
    num_partitions: int | None = None,
    step: int = 1,
) -> DataFrame:
    """Add ``key`` numbering rows ``start, start + step, ...`` in ascending ``order_by``.

    ``order_by`` must be unique; strings compare in byte order.
    """
    ranged = range_checkpoint(df, order_by, num_partitions)
    keyed = number_ranged(ranged, key, 0)
    return keyed.select((F.lit(start) + F.col(key) * step).cast("long").alias(key), *df.columns)


def with_unknown_member(dim: DataFrame, key: str, values: Mapping[str, object], key_value: int = -1) -> DataFrame:
    """Append the unknown member row: ``key = key_value`` plus ``values``.

    Columns missing from ``values`` are NULL; every value is cast to the
    dimension's column type.
    """
    types = dict(dim.dtypes)
    row: list[Column] = []
    for name in dim.columns:
        if name == key:
            row.append(F.lit(key_value).cast(types[name]).alias(name))
        elif name in values:
            row.append(F.lit(values[name]).cast(types[name]).alias(name))
        else:
            row.append(F.lit(None).cast(types[name]).alias(name))
    member = dim.sparkSession.range(1).select(*row)
    return dim.unionByName(member)


@dataclass(frozen=True)
class RangeProfile:
    """What one pass over a range-checkpointed DataFrame found.

    ``rows`` maps partition index to row count, ``repeated`` counts rows whose
    key equals the previous row's key (the data is sorted, so every repeated
    key is adjacent), and ``flags`` counts rows where each named check holds.
    """

    rows: dict[int, int]
    repeated: int
    flags: dict[str, int]


def profile_ranged(ranged: DataFrame, keys: Sequence[str], checks: Mapping[str, Column] | None = None) -> RangeProfile:
    """Count rows per partition, adjacent repeated keys and check hits in one narrow pass.

    Each partition streams its key columns (and one boolean per check) through
    Arrow; only one summary row per partition reaches the driver. Equal keys
    always share a range partition and sit next to each other, so comparing
    neighbours finds every repeat; this replaces a shuffle of every key for
    the uniqueness check.
    """
    checks = dict(checks or {})
    key_cols = [F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)]
    flag_cols = [F.coalesce(c, F.lit(False)).alias(f"_f{i}") for i, c in enumerate(checks.values())]
    prepared = ranged.select(*key_cols, *flag_cols)
    n_keys, n_flags = len(keys), len(checks)
    schema = "part long, rows long, repeated long" + "".join(
        f", f{i} long" for i in range(n_flags)
    )

    def summarise(batches):
        import pyarrow as pa
        import pyarrow.compute as pc
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        rows = repeated = 0
        flags = [0] * n_flags
        previous = None
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            cols = [batch.column(i) for i in range(n_keys)]
            if n > 1:
                same = None
                for c in cols:
                    eq = pc.equal(c.slice(1), c.slice(0, n - 1))
                    same = eq if same is None else pc.and_(same, eq)
                repeated += pc.sum(pc.cast(pc.fill_null(same, False), pa.int64())).as_py() or 0
            head = tuple(c[0].as_py() for c in cols)
            if previous is not None and None not in head and head == previous:
                repeated += 1
            previous = tuple(c[n - 1].as_py() for c in cols)
            for i in range(n_flags):
                flags[i] += pc.sum(pc.cast(batch.column(n_keys + i), pa.int64())).as_py() or 0
            rows += n
        row = {"part": part, "rows": rows, "repeated": repeated}
        row.update({f"f{i}": flags[i] for i in range(n_flags)})
        yield pa.RecordBatch.from_pylist([row])

    summaries = prepared.mapInArrow(summarise, schema).collect()
    totals = [0] * n_flags
    for s in summaries:
        for i in range(n_flags):
            totals[i] += s[f"f{i}"]
    return RangeProfile(
        rows={s["part"]: s["rows"] for s in summaries},
        repeated=sum(s["repeated"] for s in summaries),
        flags=dict(zip(checks, totals)),
    )


def number_profiled(ranged: DataFrame, key: str, profile: RangeProfile, start: int = 1) -> DataFrame:
    """Number a range-checkpointed DataFrame from partition counts already measured."""
    return _number_with_counts(ranged, key, profile.rows, start)[0]


def number_groups(
    groups: DataFrame, group: str, size: str, key: str, start: int = 1, checks: Mapping[str, Column] | None = None
) -> tuple[DataFrame, dict[str, int]]:
    """Reserve ``size`` consecutive numbers for every group, in ascending order of ``group``.

    Returns ``group`` with its first number as ``key``, and how many groups fail each named check.
    The numbers are a running total: sorted partitions are summed up first, one row each reaches
    the driver, and every partition continues from the total before it. So rows can be
    numbered across all groups while only one row for each group is sorted.
    """
    checks = dict(checks or {})
    flags = [F.coalesce(condition, F.lit(False)).alias(f"_f{i}") for i, condition in enumerate(checks.values())]
    ranged = range_checkpoint(groups.select(group, F.col(size).cast("long").alias("_size"), *flags), [group])
    parted = ranged.withColumn("_part", F.shiftright(F.monotonically_increasing_id(), _POSITION_BITS).cast("int"))
    failed = [F.count_if(f"_f{i}").alias(f"_f{i}") for i in range(len(checks))]
    offsets, running, found = {}, start, [0] * len(checks)
    for part in sorted(parted.groupBy("_part").agg(F.sum("_size").alias("rows"), *failed).collect(), key=lambda r: r["_part"]):
        offsets[part["_part"]] = running
        running += part["rows"]
        found = [n + part[f"_f{i}"] for i, n in enumerate(found)]

    def reserve(batches):
        import pyarrow as pa
        import pyarrow.compute as pc

        following = None
        for batch in batches:
            if batch.num_rows:
                following = offsets[batch["_part"][0].as_py()] if following is None else following
                ends = pc.cumulative_sum(batch["_size"], following)
                first = pc.subtract(ends, batch["_size"])
                following = ends[-1].as_py()
                yield pa.RecordBatch.from_pydict({group: batch[group], key: first})

    kind = dict(groups.dtypes)[group]
    numbered = parted.select(group, "_size", "_part").mapInArrow(reserve, f"`{group}` {kind}, `{key}` long")
    return numbered, dict(zip(checks, found))
