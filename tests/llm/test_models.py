"""Trained and approximate operators: held-out accuracy and recall against brute force."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from beanline.llm import language_id, neighbours


def test_language_of_held_out_documents(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")).withColumn("held_out", language_id.held_out())
    model = language_id.train_language_model(docs.where("NOT held_out"))
    out = language_id.predict_language(docs, model, ["lang", "held_out"]).where("held_out AND lang IS NOT NULL")
    assert out.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.95
    odd = spark.createDataFrame([(1, None, 0.5), (2, "", 0.5), (3, "12 !?", 0.5), (4, "the and of", 0.5)], "doc_id INT, text STRING, score DOUBLE")
    got = {r.doc_id: r for r in language_id.predict_language(odd, model, ["doc_id"]).collect()}
    assert [got[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3 and 0 < got[4].score <= 1
    assert language_id.identified(odd, model).columns == odd.columns
    both = docs.select("doc_id", "text", F.lit("x").alias("row"), F.lit(1).alias("letters")).unionByName(odd.select("doc_id", "text"), allowMissingColumns=True)
    known = language_id.predict_language(both, model, ["doc_id"]).where((F.col("lang_pred") != "und") & (F.col("score") >= language_id.LEAST_SCORE))
    assert sorted(r.doc_id for r in language_id.identified(both, model).collect()) == sorted(r.doc_id for r in known.collect())
    assert language_id.identified(both.limit(0), model).count() == language_id.identified(both, None).count() == 0
    assert language_id.train_language_model(docs.limit(0)) is None


def test_language_sample_with_many_copies(spark):
    """Every text more often than the sample has places, and one language with a single row."""
    texts = spark.createDataFrame([("the old mill", "en"), ("die alte Mühle", "de"), ("le vieux moulin", "fr")], "text STRING, lang STRING")
    rare = spark.createDataFrame([("il vecchio mulino", "it")], texts.schema)
    sample = language_id._sample(texts.crossJoin(spark.range(language_id.SAMPLE_DOCUMENTS + 1)).select("text", "lang").union(rare))
    assert sorted(r["lang"] for r in sample) == ["de", "en", "fr", "it"]


def test_neighbours_against_all_pairs(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 16)).astype(np.float32)
    vectors[100:140] = vectors[100]  # copies of one vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5050, [0.0] * 16), (5100, [float("nan")] * 16), (5150, [None] * 16), (5200, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id BIGINT, embedding ARRAY<FLOAT>")
    got = {}
    for r in neighbours.nearest_neighbours(table, F.col("vec_id") % 50 == 0).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    assert set(got) == set(range(0, 3000, 50))
    assert [got[100][k][0] for k in range(1, 6)] == [101, 102, 103, 104, 105]
    hits = 0
    for q, found in got.items():
        scores = unit @ unit[q]
        scores[q] = -2
        hits += len(set(np.argsort(-scores)[:5]) & {v for v, _ in found.values()}) if q != 100 else 5
    assert hits / (5 * len(got)) > 0.9


def test_too_few_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0])], "vec_id BIGINT, embedding ARRAY<FLOAT>")
    assert [(r.query_id, r.vec_id) for r in neighbours.nearest_neighbours(table, F.col("vec_id") == 0).collect()] == [(0, 1)]
    assert neighbours.nearest_neighbours(table.limit(0), F.col("vec_id") == 0).count() == 0
