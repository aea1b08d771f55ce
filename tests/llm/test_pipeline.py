"""The corpus pipeline on a small made-up corpus with odd rows."""

from __future__ import annotations

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.fixture(scope="module")
def folder(spark, scratch_dir):
    rnd = random.Random(2)
    words = {"en": "the of and river house green window paper little morning", "de": "der die und fluss haus grünes fenster papier kleiner morgen"}

    def text(lang, n):
        return " ".join(rnd.choice(words[lang].split()) + rnd.choice(["", "", "", ",", "."]) for _ in range(n))

    rows = [(i, text(lang, 80 + i), lang) for i, lang in enumerate(["en", "de"] * 20)]
    copied = rows[4][1]
    rows += [(100, copied, "en"), (101, copied.replace("river", "house", 1), "en"), (102, None, "en"), (103, "", None), (104, "12 34 !?", "de"),
             (None, text("en", 90), "en"), (None, text("de", 90), None)]
    path = f"{scratch_dir}/pipeline"
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").select(
        "*", F.lit("made up").alias("source"), F.length("text").cast("long").alias("n_chars"))
    docs.write.mode("errorifexists").parquet(f"{path}/documents.parquet")
    return path


def test_every_document_with_a_text_of_its_own_is_packed(spark, folder):
    got = corpus_pipeline.run(spark, folder).collect()
    kept = [r["doc_id"] for r in got if r["piece"] == 0]
    assert kept.count(None) == 2 and set(range(40)) <= set(kept)
    assert not {100, 102, 103, 104} & set(kept)
    used = {}
    for r in got:
        used[r["sequence_id"]] = used.get(r["sequence_id"], 0) + r["length"]
    assert max(used.values()) <= 2048


def test_stages_return_the_columns_of_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns
        assert stage(spark, docs.limit(0), folder).count() == 0


def test_languages_are_told_from_few_documents_at_a_time(spark, folder, monkeypatch):
    """Whole documents wait while Python reads their texts, so a batch must stay small."""

    def predict(text, model):
        @F.pandas_udf("lang string, score double")
        def by_size(texts: pd.Series) -> pd.DataFrame:
            return pd.DataFrame({"lang": ["en" if len(texts) <= 1000 else "und"] * len(texts), "score": 1.0})
        return by_size(text)

    monkeypatch.setattr(corpus_pipeline.language, "predict_language", predict)
    docs = spark.range(0, 2500, 1, 1).selectExpr("id as doc_id", "'the river' as text", "'en' as lang", "'made up' as source", "9L as n_chars")
    assert corpus_pipeline.known_language(spark, docs, folder).count() == 2500
