"""Cost models: held-out quality, reloading, stream scoring and the network's gradients."""

import math

import numpy as np
from pyspark.sql import functions as F
from wardlens.plans import training


def _mad(df, col):
    mean = df.agg(F.avg(col)).first()[0]
    return df.agg(F.avg(F.abs(F.col(col) - F.lit(mean)))).first()[0]


def test_narrow_gbt_in_sample(spark, sf001, tmp_path):
    row = training.train_narrow_gbt(spark, sf001, str(tmp_path / "m")).first()
    adm = spark.read.parquet(f"{sf001}/admissions.parquet")
    assert row.training_rows == adm.filter(F.col("age").isNotNull() & F.col("billing_amount").isNotNull()).count()
    assert row.r2 >= 0.6


def test_narrow_mlp_learns(spark, sf001, tmp_path):
    row = training.train_narrow_mlp(spark, sf001, str(tmp_path / "m")).first()
    adm = spark.read.parquet(f"{sf001}/admissions.parquet")
    n = adm.filter(F.col("age").isNotNull() & F.col("billing_amount").isNotNull()).count()
    assert row.train_rows + row.validation_rows + row.test_rows == n
    assert row.test_rows == math.ceil(0.2 * n)
    assert row.r2 >= 0.3
    vocab = spark.read.parquet(str(tmp_path / "m" / "vocabulary"))
    assert vocab.count() == training.category_vocabulary(spark, sf001).count()


def test_wide_mlp_history(spark, sf001, tmp_path):
    history = training.train_wide_mlp(spark, sf001, str(tmp_path / "m")).orderBy("epoch").collect()
    assert [h.epoch for h in history] == [1, 2, 3, 4, 5]
    from wardlens.operators import features as feat

    parts = feat.split_exact(training._clean(spark, sf001), feat.mlp_split_sizes(0.2, 0.1), 42)
    validation = parts.filter(F.col("part") == "validation")
    assert min(h.val_mae for h in history) < _mad(validation, "billing_amount")
    assert spark.read.json(str(tmp_path / "m" / "metrics")).count() == 1


def test_models_reload_exactly(spark, sf001):
    rows = {r.model: r for r in training.model_reload_check(spark, sf001).collect()}
    assert set(rows) == {"wide_gbt", "narrow_gbt", "narrow_mlp", "wide_mlp"}
    assert all(r.rows_differing == 0 and r.rows_compared > 0 for r in rows.values())


def test_predictions_are_compared_without_a_shuffle_of_rows(spark, monkeypatch):
    def model(wrong):
        return lambda d: d.select("*", F.when(~F.col("id").isin(wrong), F.col("id") * 1.5).alias("prediction"))

    monkeypatch.setattr(type(spark.range(1)), "join", None)
    monkeypatch.setattr(type(spark.range(1)), "checkpoint", None)
    rows = spark.range(10)
    assert training.differing(model([1]), model([1]), rows) == (10, 0)
    assert training.differing(model([1]), model([1, 2, 3]), rows) == (10, 2)
    assert training.differing(model([]), model([]), rows.limit(0)) == (0, 0)
