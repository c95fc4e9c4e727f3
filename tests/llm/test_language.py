import random

from pyspark.sql import functions as F

from kaiten.llm.language import document_languages, fit, predict_languages


def made_up(alphabet, seed, n=60):
    """Words drawn from the letters of a made-up language."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(alphabet) for _ in range(rng.randrange(2, 8))) for _ in range(n))


def test_separates_alphabets_and_marks_texts_without_letters(spark):
    langs = {"aa": "abcdefgh", "bb": "hijklmno", "cc": "дежзийкл"}
    rows = [(made_up(a, 31 * i), lang) for lang, a in langs.items() for i in range(80)]
    rows += [(None, "aa"), ("text without a label", None), ("", "bb")]
    network = fit(spark.createDataFrame(rows, "text string, lang string"))
    asked = [(i, made_up(a, -i - 1, 400 if i % 2 else 5), lang) for lang, a in langs.items() for i in range(20)]
    asked += [(None, None, "und"), (1, "", "und"), (2, "12 .. 3½²", "und"), (3, " ", "und"), (4, "abcde " * 50000, "aa")]
    frame = spark.createDataFrame(asked, "doc_id long, text string, lang string")
    out = predict_languages(frame, network, ["doc_id", "lang"]).collect()
    assert len(out) == len(asked) and all(r.lang_pred == r.lang and 0 <= r.score <= 1 for r in out)


def test_nothing_to_learn_from(spark):
    none = spark.createDataFrame([], "text string, lang string")
    asked = spark.createDataFrame([(1, "abc")], "doc_id long, text string")
    assert [tuple(r) for r in predict_languages(asked, fit(none), ["doc_id"]).collect()] == [(1, "und", 0.0)]


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    out = document_languages(spark, sf001).join(docs, "doc_id").where("held_out and lang is not null and lang_pred <> 'und'")
    right, asked = out.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert asked > 100 and right / asked > 0.95
