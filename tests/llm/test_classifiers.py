"""Language and toxicity models on made-up texts: accuracy on texts they haven't seen."""

import random

import numpy as np
from pyspark.sql import functions as F

from starmart.llm import language_id, toxicity

WORDS = {
    "en": "the and with house water thing little would every brother light morning shown".split(),
    "de": "der und mit haus wasser ding kleine würde jeder bruder licht morgen gezeigt".split(),
    "fr": "le et avec maison eau chose petite serait chaque frère lumière matin montré".split(),
}


def made_up(rng, language, size=30):
    return " ".join(rng.choices(WORDS[language], k=size)).capitalize() + "."


def plain_marginals(scores, transitions):
    forward = [np.exp(scores[0])]
    for s in scores[1:]:
        step = forward[-1] @ np.exp(transitions) * np.exp(s)
        forward.append(step / step.sum())
    backward = [np.ones(scores.shape[1])]
    for s in scores[:0:-1]:
        step = np.exp(transitions) @ (backward[-1] * np.exp(s))
        backward.append(step / step.sum())
    joint = np.array(forward) * np.array(backward[::-1])
    return joint / joint.sum(axis=1, keepdims=True)


def test_forward_backward_in_blocks_equals_single_steps():
    rng = np.random.default_rng(8)
    lengths = [1, 3, 64, 65, 200, 128, 7]
    starts = np.cumsum([0, *lengths[:-1]])
    scores, transitions = 2 * rng.normal(size=(sum(lengths), 3)), rng.normal(size=(3, 3))
    want = np.concatenate([plain_marginals(scores[a : a + n], transitions) for a, n in zip(starts, lengths)])
    assert np.allclose(language_id.marginals(scores, transitions, starts), want, atol=1e-5)


def test_languages_of_unseen_and_mixed_texts(spark):
    rng = random.Random(9)
    model = language_id.train([(x, made_up(rng, x)) for x in WORDS for _ in range(60)])
    rows = [(x, made_up(rng, x, rng.randint(3, 80))) for x in WORDS for _ in range(30)]
    rows += [("und", t) for t in (None, "", "12 %% ...")] + [("de", made_up(rng, "en", 20) + " " + made_up(rng, "de", 60))]
    docs = spark.createDataFrame(rows, "want string, t string")
    found = docs.select("want", language_id.language_column(F.col("t"), model).alias("f")).collect()
    assert all(r["want"] == r["f"]["language"] and 0 <= r["f"]["score"] <= 1 for r in found)
    words = language_id.Tagger(model)
    names, scores, certainty = words.classify([made_up(rng, "fr", 50) + " " + made_up(rng, "en", 45)])
    assert names == ["fr"] and 0.4 < scores[0] < 0.65  # about half of its words
    assert certainty[0] > 0.8


def test_models_without_training_texts(spark):
    docs = spark.createDataFrame([("some text",), (None,)], "t string")
    language = language_id.language_column(F.col("t"), language_id.train([]))
    score = toxicity.toxicity_column(F.col("t"), toxicity.train([(False, "fine")]))
    rows = docs.select(language.alias("l"), score.alias("s")).collect()
    assert {r["l"]["language"] for r in rows} == {"und"} and {r["s"] for r in rows} == {0.5}


def test_toxicity_of_unseen_texts(spark):
    """The insults are invented words, put into texts for this test."""
    rng = random.Random(10)

    def text(toxic, size):
        words = rng.choices(WORDS["en"] + WORDS["de"], k=size)
        for _ in range(2 + size // 50 if toxic else 0):
            words.insert(rng.randrange(len(words)), rng.choice(["blorghead", "Snurfwit", "grubbox"]))
        return " ".join(words)

    model = toxicity.train([(k % 3 == 0, text(k % 3 == 0, rng.randint(5, 300))) for k in range(300)])
    rows = [(k % 2, text(k % 2, rng.choice([6, 60, 3000]))) for k in range(80)]
    docs = spark.createDataFrame(rows, "toxic int, t string")
    found = docs.select("toxic", toxicity.toxicity_column(F.col("t"), model).alias("s")).collect()
    assert np.mean([(r["s"] >= 0.5) == r["toxic"] for r in found]) >= 0.97
    assert 0 <= model.score("") < 0.5
