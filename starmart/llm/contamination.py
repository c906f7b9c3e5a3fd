"""Find benchmark passages in training documents with an FM-index.

Every run of 13 consecutive words of a benchmark item is a window; an item with
fewer words is one window. Documents are read in shards. A shard's words that
occur in no benchmark item can be in no window, so only runs of benchmark words
long enough for the shortest window are indexed. Over these runs the shard gets
an FM-index: the Burrows-Wheeler transform of its words in a wavelet tree. All
windows are then searched backwards at once, their places are read from sampled
suffix positions, and overlapping matches merge into removal spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.texts import slices, text_bytes

WINDOW_WORDS = 13
BENCHMARK_BLOCK_BYTES = 32 << 20
SAMPLE_EVERY = 8

# Words consist of digits, letters a to z in either case and everything beyond ASCII.
_WORD_BYTES = b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(0x80, 0x100))
_TO_WORDS = bytes(b if b in _WORD_BYTES else 0x20 for b in bytes(range(256)).lower())
_WORD = re.compile(rb"[^ ]+")

RESULT = "n_words long, spans array<struct<first:int,last:int,start:int,end:int>>, items array<string>"
_SPAN = pa.struct([("first", pa.int32()), ("last", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_TO_WORDS).split()


class WaveletTree:
    """Occurrences of a symbol before a position, over a sequence of small numbers."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self.ones, self.zeros, self.shifts = [], [], range(max(1, int(n_symbols - 1).bit_length()))[::-1]
        for shift in self.shifts:
            bits = (symbols >> shift) & 1
            self.ones.append(np.concatenate(([0], np.cumsum(bits))))
            self.zeros.append(len(bits) - int(self.ones[-1][-1]))
            symbols = np.concatenate((symbols[bits == 0], symbols[bits == 1]))

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        starts = np.zeros_like(ends)
        for shift, ones, zeros in zip(self.shifts, self.ones, self.zeros):
            bit = (symbols >> shift) & 1 == 1
            starts = np.where(bit, zeros + ones[starts], starts - ones[starts])
            ends = np.where(bit, zeros + ones[ends], ends - ones[ends])
        return ends - starts


class FMIndex:
    """Backward search and location of word sequences in a text of symbols from 1 up."""

    def __init__(self, text: np.ndarray, n_symbols: int):
        text = np.append(text, 0)
        order = self._suffix_order(text)
        self.last = text[order - 1]
        self.tree = WaveletTree(self.last, n_symbols)
        self.before = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=n_symbols))))
        self.sampled = np.where(order % SAMPLE_EVERY == 0, order, -1)

    @staticmethod
    def _suffix_order(text: np.ndarray) -> np.ndarray:
        """Suffix array: sort by the first 1, 2, 4, ... symbols until no two suffixes tie."""
        rank, width = np.unique(text, return_inverse=True)[1].astype(np.int64), 1
        while True:
            following = np.zeros_like(rank)
            following[:-width or None] = rank[width:] + 1
            key = rank * (len(text) + 1) + following
            order = np.argsort(key, kind="stable")
            rank[order] = np.concatenate(([0], np.cumsum(np.diff(key[order]) != 0)))
            width *= 2
            if rank[order[-1]] == len(text) - 1 or width >= len(text):
                return order

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Range of suffixes that begin with each row of ``patterns``."""
        low = np.zeros(len(patterns), np.int64)
        high = np.full(len(patterns), len(self.last), np.int64)
        for symbols in patterns.T[::-1]:
            low = self.before[symbols] + self.tree.rank(symbols, low)
            high = self.before[symbols] + self.tree.rank(symbols, high)
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes: step back to the nearest sampled one."""
        found, steps, open_ = np.full(len(rows), -1, np.int64), 0, np.arange(len(rows))
        while len(open_):
            at = self.sampled[rows]
            found[open_[at >= 0]] = at[at >= 0] + steps
            open_, rows = open_[at < 0], rows[at < 0]
            symbols = self.last[rows]
            rows = self.before[symbols] + self.tree.rank(symbols, rows)
            steps += 1
        return found


class Benchmark:
    """The distinct windows of a block of items, by length, and the items that have them."""

    def __init__(self, items: list[tuple[str, bytes]], window_words: int):
        self.ids = sorted({name for name, _ in items})
        number = {name: k for k, name in enumerate(self.ids)}
        self.words: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[int]] = {}
        for name, text in items:
            symbols = [self.words.setdefault(w, len(self.words) + 2) for w in words_of(text)]
            size = min(window_words, len(symbols))
            for at in range(len(symbols) - size + 1 if size else 0):
                owners.setdefault(tuple(symbols[at : at + size]), set()).add(number[name])
        self.by_length = {}
        for size in sorted({len(w) for w in owners}):
            windows = [w for w in owners if len(w) == size]
            self.by_length[size] = np.array(windows, np.int64), [np.array(sorted(owners[w])) for w in windows]
        self.shortest = min(self.by_length, default=0)

    def search(self, symbols: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, dict[int, set[int]]]:
        """Which of a shard's words are in a match, and the items found in each document.

        ``symbols`` are the shard's words in order, 1 where no item has the word;
        documents are separated by at least one such word. ``doc`` is each word's document.
        """
        hit, items = np.zeros(len(symbols) + 1, np.int64), {}
        known = np.concatenate(([0], symbols > 1, [0])).astype(np.int8)
        starts, ends = np.flatnonzero(np.diff(known) == 1), np.flatnonzero(np.diff(known) == -1)
        kept = ends - starts >= self.shortest
        lengths = (ends - starts + 1)[kept]  # each run takes the foreign word behind it along
        if not self.by_length or not kept.any():
            return hit[:-1] > 0, items
        firsts = np.cumsum(lengths) - lengths
        places = np.arange(lengths.sum()) + np.repeat(starts[kept] - firsts, lengths)
        index = FMIndex(np.append(symbols, 1)[places], len(self.words) + 2)
        for size, (windows, owners) in self.by_length.items():
            low, high = index.search(windows)
            counts = high - low
            rows = np.arange(counts.sum()) + np.repeat(low - np.cumsum(counts) + counts, counts)
            at = places[index.locate(rows)]
            np.add.at(hit, at, 1)
            np.add.at(hit, at + size, -1)
            pairs = np.unique(doc[at] * len(windows) + np.repeat(np.arange(len(windows)), counts))
            for pair in pairs.tolist():
                items.setdefault(pair // len(windows), set()).update(owners[pair % len(windows)].tolist())
        return np.cumsum(hit)[:-1] > 0, items


def _merge(texts: pa.Array, earlier: pa.Array, benchmark: Benchmark) -> pa.Array:
    """Search one shard; add its matches to those of earlier benchmark blocks."""
    raw, known = text_bytes(texts), earlier.to_pylist()
    words = [words_of(t) for t in raw]
    counts = np.fromiter(map(len, words), np.int64, len(words))
    firsts = np.cumsum(counts + 1) - counts - 1
    symbols = np.ones(int((counts + 1).sum()), np.int64)
    for at, own in zip(firsts.tolist(), words):
        symbols[at : at + len(own)] = np.fromiter(map(benchmark.words.get, own, repeat(1)), np.int64, len(own))
    hit, items = benchmark.search(symbols, np.repeat(np.arange(len(words)), counts + 1))
    spans, names = [], []
    for k, before in enumerate(known):
        before = before or {"spans": [], "items": []}
        if k not in items:
            spans.append(before["spans"])
            names.append(before["items"])
            continue
        own = hit[firsts[k] : firsts[k] + counts[k]].copy()
        for span in before["spans"]:
            own[span["first"] : span["last"]] = True
        edges = np.flatnonzero(np.diff(np.concatenate(([0], own, [0])))).tolist()
        places = [m.span() for m in _WORD.finditer(raw[k].translate(_TO_WORDS))]
        points = np.cumsum((np.frombuffer(raw[k], np.uint8) & 0xC0) != 0x80).tolist()
        spans.append(
            [
                {"first": a, "last": b, "start": points[places[a][0]] - 1, "end": points[places[b - 1][1] - 1]}
                for a, b in zip(edges[::2], edges[1::2])
            ]
        )
        names.append(sorted({*before["items"], *(benchmark.ids[i] for i in items[k])}))
    arrays = [pa.array(counts), pa.array(spans, pa.list_(_SPAN)), pa.array(names, pa.list_(pa.string()))]
    return pa.StructArray.from_arrays(arrays, names=["n_words", "spans", "items"])


def _search_column(items: list[tuple[str, bytes]], window_words: int):
    def apply(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        benchmark = Benchmark(items, window_words)
        for texts, earlier in batches:
            parts, at = [], 0
            for part in slices(texts) if len(texts) else [texts]:
                parts.append(_merge(part, earlier.slice(at, len(part)), benchmark))
                at += len(part)
            yield pa.concat_arrays(parts)

    apply.__annotations__ = {"batches": Iterator[tuple[pa.Array, pa.Array]], "return": Iterator[pa.Array]}
    return F.arrow_udf(apply, RESULT).asNondeterministic()


def benchmark_matches(
    text: Column,
    benchmark: DataFrame,
    id_col: str,
    text_col: str,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> Column:
    """A struct for each text: ``n_words``, merged match ``spans`` and the ``items`` found.

    A span has its first word and the word after its last (``first``, ``last``),
    and the same in code points (``start``, ``end``). The benchmark is sent to the
    tasks in blocks of about ``block_bytes`` each, one search after the other, so its
    size doesn't bound what a task must hold. Items with a null id or text and
    items without words match nothing; rows with equal ids are one item; a null
    text has no words.
    """
    items = benchmark.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).cast("string").alias("text"))
    items = items.where("id is not null and text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    found = F.lit(None).cast(f"struct<{RESULT.replace(' long', ':long').replace(' array', ':array')}>")
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        found = _search_column([(r["id"], r["text"].encode()) for r in own], window_words)(text, found)
    return found


def is_contaminated(found: Column, least_share: float = 0.05) -> Column:
    """Whether matches cover at least this share of the words."""
    return (hit_words(found) > 0) & (hit_words(found) >= F.lit(least_share).cast("decimal(9,6)") * found["n_words"])


def hit_words(found: Column) -> Column:
    """Number of words inside a match."""
    return F.aggregate(found["spans"], F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"])
