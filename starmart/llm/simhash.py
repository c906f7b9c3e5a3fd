"""Near-duplicate texts by SimHash fingerprints.

A text's words are cut into overlapping shingles and each shingle is hashed to
64 bits; a fingerprint bit is set if more than half of the hashes have it set.
Texts that differ little then differ in few fingerprint bits.

Pairs within the allowed distance are found without comparing all of them:

1. Each distinct fingerprint is cut into 32 segments of two bits, and the
   number of set bits in each segment makes a point on a 32-dimensional grid.
   The Manhattan distance of two points never exceeds the bit distance of the
   fingerprints, so it is a lower bound.
2. Every point is dealt to its own grid cell and to those one step away. Two
   points at distance two or less share a cell. Fingerprints alone in all their
   cells have no partner and drop out.
3. The rest is verified exactly on the bits: fingerprints at distance two or
   less have a bit string in common that is at most one bit away from both. At
   most 65 fingerprints can share one, and each links to the smallest of them,
   so a group of many near copies gives a star of links and never all its pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.components import connected_components
from starmart.llm.texts import text_bytes, text_function

HASH_SEED = 42
FINGERPRINT_BITS = 64
LOW_BITS = 0x5555555555555555  # the lower bit of every segment
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of one text as a signed 64-bit number; 0 without any word."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    last = min(shingle_words, len(words)) - 1
    starts, ends = starts[: len(words) - last].tolist(), ends[last:].tolist()
    set_bits = np.zeros(FINGERPRINT_BITS, np.int64)
    for at in range(0, len(starts), SHINGLES_AT_ONCE):
        cuts = zip(starts[at : at + SHINGLES_AT_ONCE], ends[at : at + SHINGLES_AT_ONCE])
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in cuts], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += bits.sum(axis=0, dtype=np.int64)
    majority = np.packbits(2 * set_bits > len(starts), bitorder="little")
    return int(majority.view("<i8")[0])


def fingerprint_column(text: str | Column, shingle_words: int = 3) -> Column:
    """Fingerprints of a text column as longs."""

    def start():
        return lambda texts: pa.array([fingerprint(t, shingle_words) for t in text_bytes(texts)], pa.int64())

    return text_function("long", start)(text)


def segment_counts(bits: Column) -> Column:
    """Set bits of each two-bit segment, as a number in the segment's own two bits."""
    low = bits.bitwiseAND(F.lit(LOW_BITS))
    high = F.shiftrightunsigned(bits, 1).bitwiseAND(F.lit(LOW_BITS))
    return low.bitwiseXOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def grid_neighbours(fingerprints: DataFrame) -> DataFrame:
    """Of distinct ``bits``, those with another one at Manhattan distance two or less."""
    point, around = F.col("point"), [F.col("point")]
    for at in range(0, FINGERPRINT_BITS, 2):
        count = F.shiftrightunsigned(point, at).bitwiseAND(F.lit(3))
        # One up or down: 0 and 1 differ in the low bit, 1 and 2 in both bits.
        around.append(F.when(count < 2, point.bitwiseXOR(F.lit(1 << at))))
        both = 3 << at if at < 62 else -(1 << 62)
        around.append(F.when(count > 0, point.bitwiseXOR(F.lit(both))))
    dealt = (
        fingerprints.select("bits", segment_counts(F.col("bits")).alias("point"))
        .select("bits", F.explode(F.array(*around)).alias("cell"))
        .where("cell is not null")
    )
    shared = (
        dealt.groupBy("cell")
        .agg(F.min("bits").alias("least"), F.max("bits").alias("most"))
        .where("least < most")
        .select("cell")
    )
    return dealt.join(shared, "cell", "left_semi").select("bits").distinct()


def bit_links(fingerprints: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect all ``bits`` at most two bits apart, each within that distance."""
    bits = F.col("bits")
    flips = [F.lit(1 << at if at < 63 else -(1 << 63)) for at in range(FINGERPRINT_BITS)]
    near = fingerprints.select("bits", F.explode(F.array(bits, *[bits.bitwiseXOR(f) for f in flips])).alias("middle"))
    least = F.min("bits").over(Window.partitionBy("middle"))
    return near.select(F.col("bits").alias("a"), least.alias("b")).where("a > b").distinct()


def near_duplicates(docs: DataFrame, id_col: str, text_col: str, shingle_words: int = 3) -> DataFrame:
    """Fingerprint and duplicate group of every row: ``id``, ``bits``, ``component_id``.

    Fingerprints at two or fewer differing bits are linked, and so are all that a
    chain of links reaches. ``component_id`` is the smallest id of the group. Texts
    that are null or have no word share the fingerprint 0. A null id is kept and
    never names a group, unless the group has no other.
    """
    prints = docs.select(
        F.col(id_col).alias("id"), fingerprint_column(F.col(text_col), shingle_words).alias("bits")
    ).checkpoint()
    distinct = prints.groupBy("bits").agg(F.min("id").alias("least_id"))
    roots = connected_components(bit_links(grid_neighbours(distinct.select("bits"))))
    rooted = distinct.join(roots.withColumnRenamed("node", "bits"), "bits", "left").withColumn(
        "root", F.coalesce("root", "bits")
    )
    groups = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    named = rooted.select("bits", "root").join(groups, "root").select("bits", "component_id")
    return prints.join(named, "bits").select("id", "bits", "component_id")
