"""The corpus pipeline over small tables with copies, benchmark passages and made-up secrets."""

import random

import corpus_pipeline


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=120)) for _ in range(30)]
    passage = " ".join(rng.choices(words, k=20))
    rows = [(k, t, "en", "s", len(t), "extra") for k, t in enumerate(texts)]
    rows += [
        (40, texts[3], "en", "s", 1, None),
        (41, "%% 12", None, None, None, None),
        (42, None, "en", "s", None, None),
        (43, texts[5][:200] + " " + passage, "en", None, 7, None),
        (44, " ".join(rng.choices(words, k=90)) + " password=abcdef123456", "en", "s", 1, "x"),
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long, result string"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("q", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(found) == {*range(30), 44} and all(r["lossless"] for r in found.values())

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).dtypes == docs.dtypes
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
    cleaned = {r["doc_id"]: r for r in corpus_pipeline.without_secrets(spark, docs, str(tmp_path)).collect()}
    assert cleaned[44]["text"].endswith(" [secret]") and cleaned[44]["n_chars"] == len(cleaned[44]["text"])
    assert cleaned[42]["text"] is None and cleaned[43]["n_chars"] == 7 and len(cleaned) == len(rows)


def test_texts_that_mix_all_languages_stay(spark, tmp_path):
    """The four languages are invented, each with letters of its own."""
    rng = random.Random(12)
    letters = {"a1": "abcdef", "b1": "ghijkl", "c1": "mnopqr", "d1": "stuvwx"}

    def text(language, size):
        return " ".join("".join(rng.choices(letters[language], k=rng.randint(3, 8))) for _ in range(size))

    rows = [(k, text(x, 60), x) for k, x in enumerate(list(letters) * 30)]
    rows += [(500, " ".join(text(x, 15) for x in letters), None), (501, "12 %%", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r["doc_id"] for r in corpus_pipeline.known_language(spark, docs, str(tmp_path)).collect()}
    assert kept == {*range(120), 500}
