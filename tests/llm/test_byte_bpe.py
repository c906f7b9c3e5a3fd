"""Encoding against the tiktoken library, and exact round trips."""

import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from starmart.llm.byte_bpe import SPLIT_PATTERN, _loaded, encode, rank_file, round_trip

ODD = [
    "", " ", "  two  spaces \n\n and\tlines \r\n", "it's we'll they'RE", "a" * 3000, " " * 2000, "aab" * 900, "\x00\x1c \x1f x",
    "漢字仮名交じり文" * 80, "🎉👩‍👩‍👧" * 90, "ſtraße ½ ² ٣", "x  y z", "".join(random.Random(4).choices("etaoinshr", k=5000)),
]


@pytest.fixture(scope="module")
def library():
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=_loaded(rank_file(), SPLIT_PATTERN).ids, special_tokens={})


def test_columns_equal_the_library(spark, library):
    rows = list(enumerate([*ODD, None]))
    docs = spark.createDataFrame(rows, "k int, t string").repartition(3)
    found = docs.select("k", encode(F.col("t"), rank_file()).alias("ids"), round_trip(F.col("t"), rank_file()).alias("both")).collect()
    texts = dict(rows)
    for r in found:
        text = texts[r["k"]] or ""
        assert r["ids"] == r["both"]["ids"] == library.encode_ordinary(text)
        assert bytes(r["both"]["decoded"]).decode() == text


def test_random_texts_equal_the_library(library):
    rng, codec = random.Random(5), _loaded(rank_file(), SPLIT_PATTERN)
    texts = ["".join(rng.choices("abcdeé' \n.,1٣", k=rng.randint(0, 400))) for _ in range(400)]
    assert codec.encode(texts).to_pylist() == [library.encode_ordinary(t) for t in texts]
