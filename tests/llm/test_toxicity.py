"""The clause grammar on single clauses, and learning on made-up texts with invented insults."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from sparktextprep.llm import toxicity


def weights_of(spark, texts, insults):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    found = rows.select("i", toxicity.clause_weights(F.col("text"), insults).alias("f")).collect()
    return [r["f"] for r in sorted(found)]


def test_clauses_weigh_insults_by_what_stands_around(spark):
    texts = ["a zork", "you are a zork", "you are not a zork", "they said you are a zork", "you. A zork", "zorks, zork! zork zork zork",
             "i will hurt you", "i will hurt myself", "i will not hurt you", "", None, "a«zork»"]
    plain, aimed, negated, reported, apart, thrice, threat, harmless, spared, empty, null, quoted = weights_of(spark, texts, {"zork": 2.0})
    assert (plain["total"], aimed["total"], apart["total"], quoted["total"]) == (2.0, 3.0, 2.0, 2.0)
    assert negated["total"] < plain["total"] and reported["total"] == 1.5
    assert (thrice["clauses"], thrice["words"], thrice["total"], thrice["most"]) == (3, 5, 6.0, 2.0)
    assert threat["total"] == 5.0 and harmless["total"] == 0.0 and 0 < spared["total"] < 5.0
    assert tuple(empty) == tuple(null) == (0, 0, 0.0, 0.0)


def test_held_out_texts_are_told_apart(spark):
    rnd = random.Random(8)
    plain = ["".join(rnd.choice("aeioulmnrst") for _ in range(rnd.randint(2, 8))) for _ in range(400)]

    def text(toxic):
        words = rnd.choices(plain, k=rnd.randint(5, 400))
        for _ in range((2 + len(words) // 40) * toxic):
            words.insert(rnd.randint(0, len(words)), rnd.choice(["grobzel", "vexik"]) + rnd.choice(["", "en", "s"]))
        return " ".join(words)

    labelled = [(text(i % 8 == 0), int(i % 8 == 0)) for i in range(1200)]
    learned = spark.createDataFrame([*labelled[:800], (None, 1), ("no label", None), ("other", 7)], "text string, label int")
    model = toxicity.fit_toxicity_model(learned)
    assert {"grobzel", "vexik"} <= set(model.insults)
    asked = spark.createDataFrame([*labelled[800:], ("", 0), (None, 0), ("word " * 200_000, 0)], "text string, label int")
    got = asked.select("label", toxicity.toxicity(F.col("text"), model)["score"].alias("score")).collect()
    assert sum((r["score"] >= 0.3) == bool(r["label"]) for r in got) >= 0.98 * len(got)
    assert all(0 <= r["score"] <= 1 for r in got)


def test_one_label_gives_its_share(spark):
    for label, score in ((0, 0.0), (1, 1.0)):
        model = toxicity.fit_toxicity_model(spark.createDataFrame([("a text", label)] * 3, "text string, label int"))
        got = spark.createDataFrame([("a text",)], "text string").select(toxicity.toxicity(F.col("text"), model)["score"]).first()[0]
        assert abs(got - score) < 1e-9


def test_sampled_labels_stand_for_all(spark):
    labels = spark.range(20_000).select(F.col("id").alias("k"), (F.col("id") % 10 == 0).cast("int").alias("label"))
    sizes = {r["label"]: (r["n"], r["w"]) for r in toxicity.sample_labels(labels, "k", "label", 3_000).groupBy("label").agg(
        F.count("*").alias("n"), F.sum("weight").alias("w")).collect()}
    assert sizes[1] == (2_000, 2_000.0)
    assert 2_700 < sizes[0][0] < 3_300 and abs(sizes[0][1] - 18_000) < 1_800
