"""Spelling variants: rare words one edit away from a much more frequent one.

Comparing every word with all others, or joining on all strings one edit away, is too
much for a large vocabulary. So letters are first hashed to a few symbols. Words one
edit apart then have reduced forms that are equal or one edit apart, and over so small
an alphabet all reduced forms one edit away can be listed. They are joined to the reduced
vocabulary, and the words behind reduced forms that meet are verified as they are.

Reduced words are represented by polynomial hashes, which give the hash of every edited
form from prefix sums without spelling it out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = 6
BASE = 0x9E3779B97F4A7C15
UNBASE = pow(BASE, -1, 1 << 64)
KEYS_AT_ONCE = 1 << 20


def _reduced(words: list[str]) -> np.ndarray:
    """Words of one length as rows of symbols."""
    points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(words), -1)
    return (points * np.uint32(0x85EBCA6B) >> np.uint32(16)) % SYMBOLS


def _weights() -> np.ndarray:
    return np.random.default_rng(3).integers(1, 1 << 63, SYMBOLS, np.uint64)


def _prefix_hashes(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all prefixes of every row, from the empty one on, and the powers of the base."""
    powers = np.full(symbols.shape[1] + 1, BASE, np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers)
    terms = _weights()[symbols] * powers[:-1]
    return np.pad(np.cumsum(terms, axis=1, dtype=np.uint64), ((0, 0), (1, 0))), powers


def edited_keys(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Numbers of words of one length, with the hashes of their reduced forms and of all those one edit away."""
    symbols, weights = _reduced(words), _weights()
    before, powers = _prefix_hashes(symbols)
    whole, length = before[:, -1:], symbols.shape[1]
    step = max(1, KEYS_AT_ONCE // (2 * SYMBOLS * len(words)))
    for start in range(0, length + 1, step):
        at = slice(start, start + step)
        places = slice(start, min(start + step, length))
        head, power = before[:, at, None], powers[at, None]
        added = head + weights * power + (whole[:, :, None] - head) * np.uint64(BASE)
        changed = whole[:, :, None] + (weights - weights[symbols[:, places], None]) * powers[places, None]
        dropped = before[:, places] + (whole - before[:, 1:][:, places]) * np.uint64(UNBASE)
        keys = np.sort(np.concatenate([k.reshape(len(words), -1) for k in (added, changed, dropped)], axis=1), axis=1)
        first = np.pad(keys[:, 1:] != keys[:, :-1], ((0, 0), (1, 0)), constant_values=True)
        yield np.nonzero(first)[0], keys[first]


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Rows and words of each length, in runs whose keys stay within bounds."""
    words = words.to_pylist()
    lengths = np.array([len(w) for w in words])
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        run = max(1, KEYS_AT_ONCE // (2 * SYMBOLS * (length + 1)))
        for at in range(0, len(rows), run):
            yield rows[at : at + run], [words[k] for k in rows[at : at + run]]


def _reduced_key(word: str) -> Column:
    def key(words: pa.Array) -> pa.Array:
        keys = np.zeros(len(words), np.int64)
        for rows, some in _by_length(words):
            keys[rows] = _prefix_hashes(_reduced(some))[0][:, -1].view(np.int64)
        return pa.array(keys)

    key.__annotations__ = {"words": pa.Array, "return": pa.Array}
    return F.arrow_udf(key, "long")(word)


def _list_edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        own = batch["key"].to_numpy()
        for rows, words in _by_length(batch["word"]):
            for which, keys in edited_keys(words):
                yield pa.RecordBatch.from_pydict({"key": own[rows[which]], "near_key": keys.view(np.int64)})


def word_counts(texts: DataFrame, text_col: str, letters: str, least_length: int, least_count: int) -> DataFrame:
    """``word`` and number ``n`` of all maximal runs of ``letters`` (a regular expression's class), A to Z in lower case."""
    lowered = F.translate(F.col(text_col), CAPITALS, CAPITALS.lower())
    words = texts.select(F.explode(F.regexp_extract_all(lowered, F.lit(f"[{letters}]+"), F.lit(0))).alias("word"))
    counts = words.where(F.char_length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
    return counts.where(F.col("n") >= least_count)


def near_words(words: DataFrame) -> DataFrame:
    """All ordered pairs of ``word`` that differ by one inserted, deleted or replaced letter: ``word``, ``near``.

    Edited forms are listed once for each reduced form, however many words share it.
    """
    known = words.select("word", _reduced_key("word").alias("key")).checkpoint()
    reduced = known.groupBy("key").agg(F.min("word").alias("word"))
    edited = reduced.select("key", "word").mapInArrow(_list_edited, "key long, near_key long")
    pairs = edited.join(reduced.select(F.col("key").alias("near_key")), "near_key", "left_semi").distinct()
    spelled = pairs.join(known, "key").join(known.toDF("near", "near_key"), "near_key")
    return spelled.where((F.col("word") != F.col("near")) & (F.levenshtein("word", "near", 1) == 1)).select("word", "near")


def _follow(forms: DataFrame) -> DataFrame:
    """``word`` and the ``root`` at the end of its chain of forms; each step doubles the distance covered."""
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = roots.toDF("root", "further")
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")).checkpoint()


def spelling_variants(
    texts: DataFrame, text_col: str, letters: str, least_length: int = 6, least_count: int = 5, dominance: int = 5
) -> DataFrame:
    """Every word of the texts with the usual form it is a variant of.

    Returns ``word``; ``form``, the most frequent word one edit away (the first in code-point
    order, if several are), if it is at least ``dominance`` times as frequent, else null;
    ``root``, the last form reached from the word, itself if it has none; its number ``n``;
    the number ``n_near`` of words one edit away; and the form's number ``form_n``.
    Words are runs of ``letters`` with at least ``least_length`` of them that occur at
    least ``least_count`` times. Null and empty texts have none. ``dominance`` is above 1, so
    chains of forms end.
    """
    words = word_counts(texts, text_col, letters, least_length, least_count).checkpoint()
    near = near_words(words).join(words.toDF("near", "near_n"), "near")
    order = F.struct(-F.col("near_n"), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(order).alias("best"))
    usual = F.col("best.near").isNotNull() & (-F.col("best.col1") >= dominance * F.col("n"))
    found = words.join(best, "word", "left").select(
        "word", F.when(usual, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, -F.col("best.col1")).alias("form_n"),
    ).checkpoint()
    roots = _follow(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
