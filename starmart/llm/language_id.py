"""Language identification, word by word, with a linear-chain conditional random field.

Every word of a text gets a language; texts may switch languages midway. A word's
features are its affixes and inner character n-grams, hashed into one weight
table, and the languages whose lexicon has it. Learned transition weights tie
neighbouring words together, and the forward-backward algorithm gives each word's
probability of each language. A text's language is the one with the highest mean
probability over its words.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.texts import text_function

UNDETERMINED = "und"
_LETTER = re.compile(r"[^\W\d_]")
_NO_LETTERS = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256))

HASH_BITS = 16
NGRAM_SIZES = (1, 2, 3, 4)
BLOCK = 64
CACHED_WORDS = 400_000

# Size of the training sample, for each language: texts, and characters of a text's passage.
SAMPLE_TEXTS = 400
SAMPLE_CHARS = 1000


def words_of(text: str | None) -> list[bytes]:
    """Lower-case runs of letters, as UTF-8; beyond ASCII every character counts as one, if the text has letters."""
    return text.lower().encode().translate(_NO_LETTERS).split() if text and _LETTER.search(text) else []


def word_features(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed character n-grams of every word, one after the other, and where each word's begin.

    Words are framed by a boundary character, so n-grams at the frame are affixes.
    """
    framed = (b"\n%s\n" % b"\n".join(words)).decode()
    codes = np.frombuffer(framed.encode("utf-32-le"), np.uint32).astype(np.uint64)
    frame = np.flatnonzero(codes == 10)
    starts, ends = frame[:-1], frame[1:]
    features, owners = [], []
    hashes = np.zeros(len(codes), np.uint64)
    for size in range(1, max(NGRAM_SIZES) + 1):
        hashes = (hashes[: len(codes) - size + 1] + codes[size - 1 :] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
        if size not in NGRAM_SIZES:
            continue
        first, last = (starts + 1, ends - 1) if size == 1 else (starts, ends)
        counts = np.maximum(last - first + 2 - size, 0)
        at = np.arange(counts.sum()) + np.repeat(first - np.cumsum(counts) + counts, counts)
        features.append((hashes[at] >> np.uint64(64 - HASH_BITS)).astype(np.int64))
        owners.append(np.repeat(np.arange(len(words)), counts))
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return np.concatenate(features)[order], np.searchsorted(owner[order], np.arange(len(words)))


@dataclass
class LanguageModel:
    """Weights of the field, for ``languages`` in order."""

    languages: list[str]
    ngrams: np.ndarray  # (languages, 2 ** HASH_BITS)
    lexicon: dict[bytes, int]  # word -> language whose lexicon has it
    lexicon_weight: float
    transitions: np.ndarray  # (languages, languages)

    def scores(self, words: list[bytes]) -> np.ndarray:
        """Each distinct word's score for each language, apart from its neighbours."""
        own = np.fromiter((self.lexicon.get(w, -1) for w in words), np.int64, len(words))
        return self.feature_scores(*word_features(words), own)

    def feature_scores(self, features: np.ndarray, starts: np.ndarray, own: np.ndarray) -> np.ndarray:
        counts = np.diff(np.append(starts, len(features)))
        scores = np.stack([np.add.reduceat(weights[features], starts) for weights in self.ngrams], axis=1)
        scores /= np.sqrt(counts)[:, None]
        scores[own >= 0, own[own >= 0]] += self.lexicon_weight
        return scores


def marginals(scores: np.ndarray, transitions: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Probability of each label at each place, for sequences laid end to end.

    ``scores`` is (places, labels); ``starts`` tells where each sequence begins.
    Forward and backward messages are computed in blocks: every block first gives
    the matrix that carries a message across it, then messages hop from block to
    block, and at last all blocks fill in their places at once. The result equals
    that of stepping through each sequence.
    """
    n, k = scores.shape
    lengths = np.diff(np.append(starts, n))
    blocks = -(-lengths // BLOCK)
    firsts = np.cumsum(blocks) - blocks
    number = np.arange(blocks.sum()) - np.repeat(firsts, blocks)
    begin = np.repeat(starts, blocks) + number * BLOCK
    size = np.minimum(BLOCK, np.repeat(lengths, blocks) - number * BLOCK)
    is_last = np.repeat(blocks, blocks) == number + 1
    # Blocks in order of falling size: those that have a step t are then the first of them.
    order = np.argsort(-size, kind="stable")
    place_of = np.argsort(order)
    begin, size, number, is_last = begin[order], size[order], number[order], is_last[order]
    having = np.searchsorted(-size, -np.arange(BLOCK), "left")
    weights = np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -30)).astype(np.float32)
    places = np.minimum(begin + np.arange(BLOCK)[:, None], n - 1)
    dealt = np.ascontiguousarray(weights[places].transpose(0, 2, 1))  # (step, label, block)
    move = np.exp(transitions - transitions.max()).astype(np.float32)
    before, after = np.empty((BLOCK, k, len(begin)), np.float32), np.empty((BLOCK, k, len(begin)), np.float32)

    def sweep(steps, move, entry, following, out):
        across = np.repeat(np.eye(k, dtype=np.float32)[:, :, None], len(begin), axis=2)
        for t in steps:
            m = having[t]
            weighed = across[:, :, :m] * dealt[t, :, None, :m]
            moved = (move @ weighed.reshape(k, -1)).reshape(k, k, m)
            across[:, :, :m] = moved / moved.sum(axis=(0, 1)) if t % 8 == 0 else moved
        message = np.ones((k, len(begin)), np.float32)
        at = entry
        while len(at := at[following[at] >= 0]):
            to = following[at]
            passed = np.einsum("jin,in->jn", across[:, :, at], message[:, at])
            message[:, to] = passed / passed.sum(axis=0)
            at = to
        for t in steps:
            m = having[t]
            out[t] = message
            passed = move @ (message[:, :m] * dealt[t, :, :m])
            message[:, :m] = passed / passed.sum(axis=0) if t % 8 == 0 else passed

    next_block = np.where(is_last, -1, place_of[np.minimum(order + 1, len(order) - 1)])
    previous_block = np.where(number == 0, -1, place_of[order - 1])
    sweep(range(BLOCK), move.T, place_of[firsts], next_block, before)
    sweep(range(BLOCK)[::-1], move, place_of[firsts + blocks - 1], previous_block, after)
    joint = before * after * dealt
    joint /= joint.sum(axis=1, keepdims=True)
    probability = np.empty((n, k), np.float32)
    inside = np.arange(BLOCK)[:, None] < size
    probability[places[inside]] = joint.transpose(0, 2, 1)[inside]
    return probability


def train(texts: list[tuple[str, str]], rounds: int = 40, seed: int = 7) -> LanguageModel:
    """Fit the field to pairs of language and text.

    Passages of several texts are joined in random order to sequences that switch
    languages, from which the transitions are learned; each word's label is the
    language of its passage. Weights follow the gradient of the log-likelihood,
    expected minus observed counts, with step sizes adapted to each weight.
    """
    languages = sorted({language for language, _ in texts})
    number, rng = {x: i for i, x in enumerate(languages)}, np.random.default_rng(seed)
    passages = []
    for language, text in texts:
        words = words_of(text)
        cuts = np.cumsum(rng.integers(4, 40, size=len(words) // 4 + 1))
        passages += [(number[language], words[a:b]) for a, b in zip([0, *cuts], [*cuts, len(words)]) if a < b and words[a:b]]
    if not passages:
        return LanguageModel(languages, np.zeros((len(languages), 1 << HASH_BITS)), {}, 0.0, np.zeros((len(languages),) * 2))
    rng.shuffle(passages)
    labels = np.concatenate([np.full(len(words), k) for k, words in passages])
    tokens = [w for _, words in passages for w in words]
    vocabulary, token = np.unique(np.array(tokens, object), return_inverse=True)
    counts = np.zeros((len(vocabulary), len(languages)))
    np.add.at(counts, (token, labels), 1)
    clear = (counts.sum(axis=1) >= 5) & (counts.max(axis=1) >= 0.8 * counts.sum(axis=1))
    lexicon = {vocabulary[i]: int(counts[i].argmax()) for i in np.flatnonzero(clear)}
    features, starts = word_features(list(vocabulary))
    sizes = np.diff(np.append(starts, len(features)))
    own = np.array([lexicon.get(w, -1) for w in vocabulary])
    k = len(languages)
    model = LanguageModel(languages, np.zeros((k, 1 << HASH_BITS)), lexicon, 0.0, np.zeros((k, k)))
    squares = [np.full_like(model.ngrams, 1e-6), 1e-6, np.full((k, k), 1e-6)]
    observed = np.eye(k)[labels]
    sequences = np.arange(0, len(tokens), 200)
    inner = np.setdiff1d(np.arange(len(tokens) - 1), sequences - 1)
    for _ in range(rounds):
        scores = model.feature_scores(features, starts, own)[token]
        probability = marginals(scores, model.transitions, sequences)
        off = probability - observed
        words = np.stack([np.bincount(token, off[:, j], len(vocabulary)) for j in range(k)], axis=1)
        spread = [np.repeat(words[:, j] / np.sqrt(sizes), sizes) for j in range(k)]
        ngrams = np.stack([np.bincount(features, x, 1 << HASH_BITS) for x in spread])
        lexical = words[own >= 0, own[own >= 0]].sum()
        expected = (probability[inner].T @ probability[inner + 1]) if len(inner) else np.zeros((k, k))
        moves = expected - (observed[inner].T @ observed[inner + 1])
        gradients = [ngrams / len(tokens) + 1e-6 * model.ngrams, lexical / len(tokens), moves / len(tokens)]
        squares = [s + g * g for s, g in zip(squares, gradients)]
        steps = [0.5 * g / np.sqrt(s) for s, g in zip(squares, gradients)]
        model.ngrams -= steps[0]
        model.lexicon_weight -= float(steps[1])
        model.transitions -= steps[2]
    return model


def training_sample(docs: DataFrame, id_col: str, text_col: str, language_col: str) -> list[tuple[str, str]]:
    """A bounded sample of labelled passages: ``SAMPLE_TEXTS`` for each language, chosen by hash.

    Of a text longer than ``SAMPLE_CHARS`` a passage from a place chosen by hash is taken.
    """
    rows = docs.select(
        F.col(text_col).alias("text"),
        F.col(language_col).cast("string").alias("language"),
        F.xxhash64(F.col(id_col).cast("string"), F.lit("sample")).alias("pick"),
    ).where("text is not null and language is not null")
    counts = {r["language"]: r["count"] for r in rows.groupBy("language").count().collect()}
    if not counts:
        return []
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, SAMPLE_TEXTS / n))])
    chosen = rows.where(F.pmod("pick", F.lit(1 << 20)) < share[F.col("language")] * (1 << 20))
    length = F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(0)) + 1
    passage = F.substring("text", (F.pmod(F.shiftright("pick", 20), length) + 1).cast("int"), F.lit(SAMPLE_CHARS))
    return [(r["language"], r["passage"]) for r in chosen.select("language", passage.alias("passage")).orderBy("language", "passage").collect()]


class Tagger:
    """Applies a model to texts; word scores are remembered from text to text."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.words: dict[bytes, int] = {}
        self.table = np.zeros((0, len(model.languages)), np.float32)

    def classify(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language of each text, its mean word probability, and the mean of each word's highest probability."""
        words = [words_of(t) if self.model.languages else [] for t in texts]
        if len(self.words) > CACHED_WORDS:
            self.words, self.table = {}, self.table[:0]
        new = list({w for own in words for w in own}.difference(self.words))
        if new:
            self.words.update(zip(new, range(len(self.words), len(self.words) + len(new))))
            self.table = np.concatenate((self.table, self.model.scores(new).astype(np.float32)))
        counts = np.fromiter(map(len, words), np.int64, len(words))
        names, means, certainty = [UNDETERMINED] * len(texts), np.zeros(len(texts)), np.zeros(len(texts))
        some = np.flatnonzero(counts)
        if not len(some):
            return names, means, certainty
        ids = np.fromiter(map(self.words.__getitem__, chain.from_iterable(words)), np.int64, int(counts.sum()))
        starts = np.cumsum(counts[some]) - counts[some]
        probability = marginals(self.table[ids], self.model.transitions, starts)
        average = np.add.reduceat(probability, starts, axis=0) / counts[some][:, None]
        for k, best in zip(some.tolist(), average.argmax(axis=1).tolist()):
            names[k] = self.model.languages[best]
        means[some] = average.max(axis=1)
        certainty[some] = np.add.reduceat(probability.max(axis=1), starts) / counts[some]
        return names, np.minimum(means, 1.0), np.minimum(certainty, 1.0)


def language_column(text: Column, model: LanguageModel) -> Column:
    """A struct of each text's ``language``, ``score`` and ``certainty``, both from 0 to 1.

    The score is the language's share of the words; the certainty tells how sure the
    words' own languages are, however many a text mixes. Texts that are null or have
    no letter get ``und`` and 0.
    """

    def start():
        tagger = Tagger(model)

        def work(texts: pa.Array) -> pa.Array:
            names, scores, certainty = tagger.classify(texts.to_pylist())
            columns = [pa.array(names, pa.string()), pa.array(scores), pa.array(certainty)]
            return pa.StructArray.from_arrays(columns, names=["language", "score", "certainty"])

        return work

    return text_function("language string, score double, certainty double", start, most_bytes=1 << 20)(text)
