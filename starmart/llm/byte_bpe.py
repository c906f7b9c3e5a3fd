"""Byte-level BPE encoding and decoding with a given table of token ranks.

A text is cut into pieces by a split pattern and each piece is encoded by
itself: starting from single bytes, the adjacent pair whose joined bytes have the
lowest rank merges first, the leftmost of equals first. Pieces of similar length
are encoded together as the rows of a padded matrix. In each round every row
merges its own next pair, and the row closes up; rows without a further merge
leave the matrix.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column

from starmart.llm.texts import text_function

# The split pattern the rank files are made for.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

NO_MERGE = np.iinfo(np.int32).max
LONG_PIECE = 256
ROWS_AT_ONCE = 1 << 14
CACHED_STRETCHES = 500_000
_SPACE = re.compile(r" (?=\S)")


class PairTable:
    """Hash table from two adjacent token ids to the id of their joined bytes."""

    def __init__(self, ids: dict[bytes, int]):
        pairs = [
            (ids[token[:cut]] << 32 | ids[token[cut:]], token_id)
            for token, token_id in ids.items()
            for cut in range(1, len(token))
            if token[:cut] in ids and token[cut:] in ids
        ]
        keys, values = np.array(pairs, np.uint64).reshape(-1, 2).T
        self.shift = np.uint64(64 - max(4, int(4 * len(pairs)).bit_length()))
        self.keys = np.full(1 << (64 - int(self.shift)), np.iinfo(np.uint64).max, np.uint64)
        self.values = np.full(len(self.keys), NO_MERGE, np.int32)
        slots, left = self._slots(keys), np.arange(len(keys))
        while len(left):  # a taken slot sends the key on to the next one
            free = self.keys[slots] == np.iinfo(np.uint64).max
            self.keys[slots[free]] = keys[left[free]]
            placed = self.keys[slots] == keys[left]
            self.values[slots[placed]] = values[left[placed]]
            left, slots = left[~placed], (slots[~placed] + 1) % len(self.keys)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Id of each joined pair, or ``NO_MERGE``; negative ids are padding."""
        keys = ((left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint32)).ravel()
        slots = self._slots(keys)
        there = self.keys[slots]
        found = np.where(there == keys, self.values[slots], NO_MERGE)
        missed = np.flatnonzero((there != keys) & (there != np.iinfo(np.uint64).max))
        while len(missed):
            slots[missed] = (slots[missed] + 1) % len(self.keys)
            there = self.keys[slots[missed]]
            hit = there == keys[missed]
            found[missed[hit]] = self.values[slots[missed[hit]]]
            missed = missed[~hit & (there != np.iinfo(np.uint64).max)]
        return found.reshape(left.shape)


class ByteBPE:
    """Encoder and decoder for one table of ranks.

    Ids are kept as the bytes of 32-bit numbers. No piece reaches across a space
    that has a visible character behind it, so the stretch between two such spaces
    is split and encoded once and then looked up.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ids = ranks
        self.tokens = pa.array([token for token, _ in sorted(ranks.items(), key=lambda x: x[1])], pa.binary())
        if sorted(ranks.values()) != list(range(len(ranks))):
            raise ValueError("ranks must be numbered from 0 without gaps")
        self.split = regex.compile(pattern).findall
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.pairs = PairTable(ranks)
        self.stretches: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Token ids of each text."""
        split = [_SPACE.split(text) for text in texts]
        firsts = [stretches.pop(0) for stretches in split]
        if len(self.stretches) > CACHED_STRETCHES:
            self.stretches.clear()
        new = list({stretch for stretches in split for stretch in stretches}.difference(self.stretches))
        self.stretches.update(zip(new, self._encode_whole([" " + stretch for stretch in new])))
        known = self.stretches.__getitem__
        ids = [first + b"".join(map(known, rest)) for first, rest in zip(self._encode_whole(firsts), split)]
        offsets = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(ids), np.int32)))

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """The bytes that each list of ids stands for."""
        joined = self.tokens.take(ids.flatten())
        ends = np.frombuffer(joined.buffers()[1], np.int32)[: len(joined) + 1]
        offsets = ends[ids.offsets.to_numpy() - ids.offsets[0].as_py()]
        return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(offsets), joined.buffers()[2]])

    def _encode_whole(self, texts: list[str]) -> list[bytes]:
        split = [self.split(text) for text in texts]
        new = list({piece for pieces in split for piece in pieces})
        known = dict(zip(new, self.encode_pieces([piece.encode() for piece in new]))).__getitem__
        return [b"".join(map(known, pieces)) for pieces in split]

    def encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of pieces, each merged by itself; a piece that is a token stays whole."""
        done = [b""] * len(pieces)
        buckets: dict[int, list[int]] = {}
        for k, piece in enumerate(pieces):
            if piece in self.ids:
                done[k] = self.ids[piece].to_bytes(4, "little")
            elif len(piece) > LONG_PIECE:
                done[k] = self._merge_long(piece)
            else:
                buckets.setdefault((len(piece) - 1).bit_length(), []).append(k)
        for rows in buckets.values():
            for at in range(0, len(rows), ROWS_AT_ONCE):
                self._merge_rows(pieces, rows[at : at + ROWS_AT_ONCE], done)
        return done

    def _merge_rows(self, pieces: list[bytes], rows: list[int], done: list[bytes]) -> None:
        width = max(len(pieces[k]) for k in rows)
        lengths = np.array([len(pieces[k]) for k in rows])
        raw = np.frombuffer(b"".join(pieces[k].ljust(width, b"\0") for k in rows), np.uint8).reshape(-1, width)
        ids = np.where(np.arange(width) < lengths[:, None], self.bytes[raw], -1)
        ranks = self._pair_ranks(ids[:, :-1], ids[:, 1:])
        which = np.array(rows)
        while len(which):
            at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(which), np.int64)
            row = np.arange(len(which))
            merged = ranks[row, at] if ranks.shape[1] else np.full(len(which), NO_MERGE)
            over = merged == NO_MERGE
            if over.any():
                own = ids[over]
                ends = 4 * np.cumsum((own >= 0).sum(axis=1))
                joined = own[own >= 0].tobytes()
                for k, start, end in zip(which[over].tolist(), [0, *ends.tolist()], ends.tolist()):
                    done[k] = joined[start:end]
                ids, ranks, which, at, merged = (x[~over] for x in (ids, ranks, which, at, merged))
                row = row[: len(which)]
                if not len(which):
                    return
            ids[row, at] = merged
            ids = self._without(ids, at + 1)
            ranks = self._without(ranks, at)
            inner = at < ranks.shape[1]
            ranks[row[inner], at[inner]] = self._pair_ranks(ids[row[inner], at[inner]], ids[row[inner], at[inner] + 1])
            inner = at > 0
            ranks[row[inner], at[inner] - 1] = self._pair_ranks(ids[row[inner], at[inner] - 1], ids[row[inner], at[inner]])

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.where((left >= 0) & (right >= 0), self.pairs.ranks(left, right), NO_MERGE)

    @staticmethod
    def _without(matrix: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The matrix with one entry taken out of each row."""
        kept = np.arange(matrix.shape[1]) != at[:, None]
        return matrix[kept].reshape(len(matrix), -1)

    def _merge_long(self, piece: bytes) -> bytes:
        """Encode one long piece; a round makes all merges of the lowest rank that come next.

        Merging from the left, the rank stays the lowest until a merge makes a pair
        of a still lower one; the round ends after that merge.
        """
        ids = self.bytes[np.frombuffer(piece, np.uint8)]
        while len(ids) > 1:
            ranks = self.pairs.ranks(ids[:-1], ids[1:])
            lowest = ranks.min()
            if lowest == NO_MERGE:
                break
            at = np.flatnonzero(ranks == lowest)
            runs = np.cumsum(np.concatenate(([True], np.diff(at) > 1))) - 1
            at = at[(at - at[np.searchsorted(runs, runs)]) % 2 == 0]  # of overlapping pairs every other one
            before = np.where(np.concatenate(([False], np.diff(at) == 2)), lowest, ids[at - 1])
            after = ids[np.minimum(at + 2, len(ids) - 1)]
            joined = np.full(len(at), lowest, np.int32)
            lower = (self.pairs.ranks(before, joined) < lowest) & (at > 0)
            lower |= (self.pairs.ranks(joined, after) < lowest) & (at + 2 < len(ids))
            if lower.any():
                at = at[: int(lower.argmax()) + 1]
            ids = ids.copy()
            ids[at] = lowest
            ids = np.delete(ids, at + 1)
        return ids.tobytes()


@lru_cache(maxsize=1)
def _loaded(ranks: bytes, pattern: str) -> ByteBPE:
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return ByteBPE(table, pattern)


def rank_file(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """A rank file's content; the folder defaults to the one in ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode(text: Column, ranks: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """Token ids of a text column, as ``array<int>``; none for null or empty texts."""

    def start():
        codec = _loaded(ranks, pattern)
        return lambda texts: codec.encode(texts.fill_null("").to_pylist())

    return text_function("array<int>", start)(text)


def round_trip(text: Column, ranks: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """A struct of a text's token ``ids`` and the bytes they decode to (``decoded``)."""

    def start():
        codec = _loaded(ranks, pattern)

        def work(texts: pa.Array) -> pa.Array:
            ids = codec.encode(texts.fill_null("").to_pylist())
            return pa.StructArray.from_arrays([ids, codec.decode(ids)], names=["ids", "decoded"])

        return work

    return text_function("ids array<int>, decoded binary", start)(text)
