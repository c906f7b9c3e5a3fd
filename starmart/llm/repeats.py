"""Find byte strings of a given length that occur more than once in a corpus.

Every place where such a string could start is a suffix, and suffixes are ordered
only as far as the length asks for: by their most significant digits first, with
groups of one suffix leaving at each pass, until equal groups are exactly the
repeated strings. The digits are chosen so that neighbouring suffixes share them
and can be handled as one row:

1. The anchor: the least of the hashed 64-byte pieces inside the string. Equal
   strings have equal anchors, and neighbouring suffixes mostly have the same one;
   they form a run. Runs whose anchor occurs nowhere else leave.
2. The run's whole content. Where all runs of an anchor are equal, all their
   strings are repeated.
3. Only where runs with one anchor differ, as at the edges of copied passages, are
   their suffixes ordered one by one through the full length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.texts import slices, text_bytes
from starmart.session import scratch_path

LENGTH = 200
ANCHOR_BYTES = 64
SLICE_BYTES = 1 << 20
CROWD = 2000

_RUNS = "anchor long, content long, id {id}, check int, first int, size int, again boolean"


def _mixed(values: np.ndarray) -> np.ndarray:
    values = values * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(32))


def rolling_hashes(data: np.ndarray, *sizes: int) -> list[np.ndarray]:
    """For each size the hashes of all strings of that many bytes, joined from hashes of halves."""
    factor = np.uint64(0xD6E8FEB86659FD93)
    halves = {1: _mixed(data.astype(np.uint64) + np.uint64(1))}
    width = 1
    while width * 2 <= max(sizes):
        half = halves[width]
        halves[width * 2] = _mixed(half[: len(half) - width] * factor + half[width:])
        width *= 2
    found = []
    for size in sizes:
        total, done, places = None, 0, max(0, len(data) - size + 1)
        for width in sorted(halves, reverse=True):
            if size & width:
                part = halves[width][done : done + places]
                total = part if total is None else _mixed(total * factor + part)
                done += width
        found.append(total)
    return found


def suffix_runs(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring string starts with one anchor, in texts laid end to end.

    Returns each run's first place, size, anchor and content hash, and whether its
    anchor occurs in it again, so that it may repeat a string itself.
    """
    starts = np.concatenate(([0], ends[:-1]))
    long_enough = ends - starts >= length
    starts, ends = starts[long_enough], ends[long_enough]
    if not len(starts):
        return (np.zeros(0, np.int64),) * 5
    pieces, strings = rolling_hashes(data, min(ANCHOR_BYTES, length), length)
    places, window = len(strings), length - min(ANCHOR_BYTES, length) + 1
    least, span = pieces, 1
    while span * 2 <= window:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[:places], least[window - span : window - span + places])
    new = np.ones(places, bool)
    new[1:] = least[1:] != least[:-1]
    new[starts] = True
    new[(ends - length + 1)[ends - length + 1 < places]] = True
    first = np.flatnonzero(new)
    size = np.diff(np.append(first, places))
    number = np.arange(places, dtype=np.uint64) - np.repeat(first, size).astype(np.uint64)
    content = np.add.reduceat(_mixed(strings + number * np.uint64(0xA0761D6478BD642F)), first)
    same = np.concatenate(([0], np.cumsum(pieces[:places] == least)))
    again = same[first + size - 1] > same[first]
    inside = ends[np.minimum(np.searchsorted(starts, first, "right") - 1, len(ends) - 1)] - length >= first
    inside &= first >= starts[0]
    return first[inside], size[inside], least[first[inside]], content[inside], again[inside]


def _find_runs(length: int):
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in slices(batch["text"], SLICE_BYTES):
                own = batch.slice(at, len(texts))
                at += len(texts)
                raw = text_bytes(texts)
                ends = np.cumsum([len(t) for t in raw])
                first, size, anchor, content, again = suffix_runs(np.frombuffer(b"".join(raw), np.uint8), ends, length)
                doc = np.searchsorted(ends, first, "right")
                begins = np.concatenate(([0], ends[:-1]))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(anchor.view(np.int64)),
                        pa.array(content.view(np.int64)),
                        own["id"].take(pa.array(doc)),
                        own["check"].take(pa.array(doc)),
                        pa.array((first - begins[doc]).astype(np.int32)),
                        pa.array(size.astype(np.int32)),
                        pa.array(again.astype(bool)),
                    ],
                    names=["anchor", "content", "id", "check", "first", "size", "again"],
                )

    return apply


def _string_hashes(contexts: list[bytes], anchors: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all strings in runs given by their bytes, and each string's run."""
    sizes = np.array([len(c) - length + 1 for c in contexts])
    (strings,) = rolling_hashes(np.frombuffer(b"".join(contexts), np.uint8), length)
    begins = np.cumsum(sizes + length - 1) - sizes - length + 1
    run = np.repeat(np.arange(len(contexts)), sizes)
    places = np.arange(len(run)) + np.repeat(begins - np.cumsum(sizes) + sizes, sizes)
    return _mixed(strings[places] ^ anchors.view(np.uint64)[run]), run


def _match_in_groups(length: int):
    """Order the suffixes of runs that arrive sorted by anchor; give the spans each run repeats.

    A run can hold strings that occur once between repeated ones, so a new span begins
    wherever the next repeated string doesn't reach the one before.
    """

    def matched(rows: pa.Table) -> pa.RecordBatch:
        strings, run = _string_hashes(rows["bytes"].to_pylist(), rows["anchor"].to_numpy(), length)
        order = np.argsort(strings, kind="stable")
        equal = np.diff(strings[order]) == 0
        repeated = np.zeros(len(strings), bool)
        repeated[order[1:][equal]] = repeated[order[:-1][equal]] = True
        begins = np.searchsorted(run, np.arange(len(rows)))
        at = np.flatnonzero(repeated)
        new = np.ones(len(at), bool)
        new[1:] = (np.diff(run[at]) > 0) | (np.diff(at) > length)
        low = np.flatnonzero(new)
        high = np.append(low[1:], len(at)) - 1 if len(at) else low
        runs = run[at[low]]
        first = rows["first"].to_numpy()[runs] - begins[runs]
        own = rows.take(pa.array(runs))
        arrays = [own["id"], own["check"], pa.array(first + at[low]), pa.array(first + at[high] + length)]
        return pa.table(arrays, names=["id", "check", "start", "end"]).combine_chunks()

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [], 0
        for batch in batches:
            waiting.append(batch)
            held += batch.nbytes
            if held > SLICE_BYTES:
                rows = pa.Table.from_batches(waiting)
                anchors = rows["anchor"].to_numpy()
                whole = int(np.searchsorted(anchors, anchors[-1]))  # the last anchor may go on
                if whole:
                    yield from matched(rows.slice(0, whole)).to_batches()
                    waiting = rows.slice(whole).to_batches()
                    held = sum(b.nbytes for b in waiting)
        if held:
            yield from matched(pa.Table.from_batches(waiting)).to_batches()

    return apply


def _list_strings(length: int):
    """One row for each string of each run."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, 500) for at in range(0, len(batch), 500)):
                strings, run = _string_hashes(part["bytes"].to_pylist(), part["anchor"].to_numpy(), length)
                begins = np.searchsorted(run, np.arange(len(part)))
                own = part.select(["id", "check"]).take(pa.array(run))
                start = part["first"].to_numpy()[run] + np.arange(len(run)) - begins[run]
                yield pa.RecordBatch.from_arrays(
                    [*own.columns, pa.array(start), pa.array(strings.view(np.int64))], names=["id", "check", "start", "string"]
                )

    return apply


def _same_text(a: DataFrame, b: DataFrame) -> Column:
    return a["id"].eqNullSafe(b["id"]) & (a["check"] == b["check"])


def _bytes_of(contents: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """The bytes that the strings of one run of each content cover."""
    runs = contents.select("anchor", "run.*")
    cut = F.substring(texts["text"].cast("binary"), runs["first"] + 1, runs["size"] + length - 1)
    return runs.join(texts, _same_text(runs, texts)).select("anchor", runs["id"], runs["check"], "first", cut.alias("bytes"))


def repeated_spans(docs: DataFrame, id_col: str, text_col: str, length: int = LENGTH) -> DataFrame:
    """Every row's ``id``, ``text`` as bytes and merged ``spans`` of repeated strings.

    A span (``start``, ``end``) in bytes is covered by strings of ``length`` bytes that
    also start elsewhere in the same or another text, overlaps included. Texts
    shorter than ``length`` and null texts have none. Rows are told apart by id and a
    checksum of the text, so null and repeated ids are fine; rows equal in both are
    copies of each other and are treated alike.
    """
    texts = docs.select(
        F.col(id_col).alias("id"), F.hash(text_col).alias("check"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )
    id_type = texts.schema["id"].dataType.simpleString()
    path = scratch_path(docs.sparkSession, "suffix-runs")
    texts.mapInArrow(_find_runs(length), _RUNS.format(id=id_type)).write.parquet(path)
    runs = docs.sparkSession.read.parquet(path)

    anchors = (
        runs.groupBy("anchor")
        .agg(F.count("*").alias("runs"), F.min("content").alias("least"), F.max("content").alias("most"), F.max("again").alias("some_again"))
        .where("runs > 1 or some_again")
        .select("anchor", ((F.col("least") == F.col("most")) & (F.col("runs") > 1)).alias("all_equal"))
    )
    shared = runs.join(anchors, "anchor").select("anchor", "content", "id", "check", "first", "size", "all_equal")
    shared_path = scratch_path(docs.sparkSession, "shared-runs")
    shared.write.parquet(shared_path)
    shared = docs.sparkSession.read.parquet(shared_path)
    span = ["id", "check", F.col("first").alias("start"), (F.col("first") + F.col("size") + length - 1).alias("end")]
    equal = shared.where("all_equal").select(*span)

    mixed = shared.where("not all_equal")
    contents = mixed.groupBy("anchor", "content").agg(
        F.count("*").alias("runs"), F.min(F.struct("first", "size", "check", "id")).alias("run")
    )
    twins = mixed.join(contents.where("runs > 1").select("anchor", "content"), ["anchor", "content"], "left_semi").select(*span)
    crowded = contents.groupBy("anchor").count().where(F.col("count") > CROWD).select("anchor")
    grouped = (
        _bytes_of(contents.join(crowded, "anchor", "left_anti"), texts, length)
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(_match_in_groups(length), f"id {id_type}, check int, start long, end long")
    )
    found = equal.union(twins).union(grouped)
    if not crowded.isEmpty():  # too many runs for one group: deal out their strings instead
        listed = _bytes_of(contents.join(crowded, "anchor", "left_semi"), texts, length).mapInArrow(
            _list_strings(length), f"id {id_type}, check int, start long, string long"
        )
        often = listed.groupBy("string").count().where("count > 1").select("string")
        matching = listed.join(often, "string", "left_semi")
        found = found.union(matching.select("id", "check", "start", (F.col("start") + length).alias("end")))

    spans = merged_spans(found)
    return texts.join(spans, _same_text(texts, spans), "left").select(
        texts["id"], texts["text"].cast("binary").alias("text"), F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType)).alias("spans")
    )


def merged_spans(spans: DataFrame) -> DataFrame:
    """The spans of each text (``id``, ``check``) in order, with touching ones joined."""
    ordered = Window.partitionBy("id", "check").orderBy("start")
    reached = F.max("end").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    begins = spans.withColumn("begins", (reached.isNull() | (F.col("start") > reached)).cast("long"))
    return (
        begins.withColumn("island", F.sum("begins").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("id", "check", "island")
        .agg(F.min("start").cast("long").alias("start"), F.max("end").cast("long").alias("end"))
        .groupBy("id", "check")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def without_spans(text: Column, spans: Column) -> Column:
    """The bytes of ``text`` outside ``spans``."""
    edges = F.concat(F.array(F.lit(0).cast("long")), F.transform(spans, lambda s: s["end"]))
    stops = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.octet_length(text).cast("long")))
    kept = F.transform(
        F.arrays_zip(edges.alias("a"), stops.alias("b")),
        lambda gap: F.substring(text, (gap["a"] + 1).cast("int"), (gap["b"] - gap["a"]).cast("int")).cast("string"),
    )
    return F.array_join(kept, "").cast("binary")
