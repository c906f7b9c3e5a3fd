"""Run a function over text columns in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 4 << 20


def slices(texts: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Cut an array of texts into runs of about ``most_bytes``; a longer text stands alone."""
    if not len(texts):
        return
    sizes = pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False)
    ends = np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + most_bytes, "right")) - 1)
        yield texts.slice(start, stop - start)
        start = stop


def text_bytes(texts: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; null counts as empty."""
    return texts.cast(pa.binary()).fill_null(b"").to_pylist()


def text_function(
    returns: str, start: Callable[[], Callable[[pa.Array], pa.Array]], most_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """A column function that maps slices of a text column to arrays of the same length.

    ``start`` runs once per task and returns the function for a slice, so tables
    and caches it builds serve all texts of the task. The column counts as
    nondeterministic: Spark then evaluates it once, however often it is used.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        work = start()
        empty = None
        for texts in batches:
            parts = [work(part) for part in slices(texts, most_bytes)]
            if not parts:
                empty = work(texts) if empty is None else empty
                parts = [empty]
            yield pa.concat_arrays(parts)

    apply.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(apply, returns).asNondeterministic()
