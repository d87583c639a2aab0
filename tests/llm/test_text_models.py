"""Classifiers on small invented texts: held-out accuracy, and rows with nothing to learn from."""

import random

import pytest
from pyspark.sql import functions as F

from registrar.llm import language_id, quality, toxicity

# Made-up languages: each has syllables of its own.
SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["schr", "eng", "ich", "ung"], "cc": ["ción", "que", "ado", "ez"]}


def words(rng: random.Random, lang: str, count: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4))) for _ in range(count)]


def test_language_of_held_out_texts(spark):
    rng = random.Random(1)
    rows = [(i, lang, " ".join(words(rng, lang, rng.randint(5, 60)))) for i in range(240) for lang in SYLLABLES]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    model = language_id.fit(docs.where("doc_id % 4 <> 2"), sample_per_lang=60)
    found = docs.where("doc_id % 4 = 2").select("lang", model.predict_column(F.col("text")).alias("p")).collect()
    assert sum(r["lang"] == r["p"]["lang"] for r in found) > 0.98 * len(found)
    assert all(0 <= r["p"]["score"] <= 1 for r in found)
    odd = spark.createDataFrame([(None,), ("",), ("12 .. ½",), ("kalo mitulo tukami lokatu mimika tulo kakalo mitutu",), ("Жжжж щщщщ",)], "text string")
    found = [r[0] for r in odd.select(model.predict_column(F.col("text"))).collect()]
    assert [r["lang"] == "und" for r in found] == [True, True, True, False, False]
    assert found[4]["rejected"] and not found[3]["rejected"]


def test_nothing_to_learn_languages_from(spark):
    docs = spark.createDataFrame([("kalo", None)], "text string, lang string")
    model = language_id.fit(docs)
    assert docs.select(model.predict_column(F.col("text")).alias("p")).first()["p"]["lang"] == "und"


def test_toxic_words_count_in_long_texts_and_misspelt(spark):
    rng = random.Random(2)
    bad = ["grumblefax", "snortwibble", "blatherskunk"]  # insults made up for this test

    def text(toxic: bool, count: int) -> str:
        found = words(rng, "aa", count)
        for _ in range(3 * toxic):
            found[rng.randrange(count)] = rng.choice(bad)
        return " ".join(found)

    rows = [(text(i % 4 == 0, rng.randint(10, 300)), int(i % 4 == 0)) for i in range(800)]
    model = toxicity.fit(spark.createDataFrame(rows[:600], "text string, toxic int"))
    held = spark.createDataFrame(rows[600:], "text string, toxic int")
    found = held.select("toxic", (model.score_column(F.col("text")) >= 0.7).cast("int").alias("predicted")).collect()
    assert sum(r["toxic"] == r["predicted"] for r in found) > 0.97 * len(found)
    odd = spark.createDataFrame([("kalo mitu grumblefaxx tuka",), ("kalo mitu loka tuka",), ("",), (None,)], "text string")
    misspelt, clean, empty, null = (r[0] for r in odd.select(model.score_column(F.col("text"))).collect())
    assert misspelt > 0.7 > clean and empty == null < 0.7


@pytest.mark.parametrize(("label", "score"), [(1, 1.0), (0, 0.0), (None, 0.0)])
def test_toxicity_with_one_label_only(spark, label, score):
    docs = spark.createDataFrame([("kalo", label)], "text string, toxic int")
    assert docs.select(toxicity.fit(docs).score_column(F.col("text"))).first()[0] == pytest.approx(score)


def test_quality_of_held_out_texts(spark):
    rng = random.Random(3)
    rows = []
    for i in range(900):
        good = i % 3 > 0
        text = " ".join(words(rng, "bb", rng.randint(20, 80)) if good else [f"{w}###" for w in words(rng, "bb", 30)])
        rows.append((i, text, "a" if good else rng.choice("ab"), "bb", int(good)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, quality int")
    model = quality.fit(docs, docs.where("doc_id < 500"), sample=300)
    scored = docs.where("doc_id >= 500").select("quality", model.score_column(F.col("text"), F.col("source"), F.col("lang")).alias("score")).collect()
    assert sum((r["score"] >= 0.5) == (r["quality"] == 1) for r in scored) > 0.98 * len(scored)
    odd = spark.createDataFrame([(None, None, None), ("", "a", "bb")], "text string, source string, lang string")
    assert all(0 <= r[0] <= 1 for r in odd.select(model.score_column(F.col("text"), F.col("source"), F.col("lang"))).collect())


def test_quality_without_labels_keeps_everything(spark):
    docs = spark.createDataFrame([(1, "kalo", "a", "aa")], "doc_id long, text string, source string, lang string")
    model = quality.fit(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert docs.select(model.score_column(F.col("text"), F.col("source"), F.col("lang"))).first()[0] > 0.99
