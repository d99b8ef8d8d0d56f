"""Feature and model jobs over a data folder: codes, vectors, splits, training,
scoring and model storage.

Models are saved below the shared folder unless a path is given, so a saved
model outlives the executors that trained it and every executor can load it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import features as feat
from ..operators import mlp, models
from ..operators.events import parse_events
from ..operators.prepare import clean_training_rows as clean
from ..operators.pricing import prediction_error
from ..session import scratch_path
from ..sources.report_files import write_report_json
from ..sources.tables import read_table, read_table_stream


def _clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean(read_table(spark, base_dir, "admissions"))


def _narrow_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    adm = read_table(spark, base_dir, "admissions")
    return adm.filter(F.col("age").isNotNull() & F.col("billing_amount").isNotNull()).select(
        "age", "gender", "medical_condition", "admission_type", "billing_amount"
    )


# --- category codes and feature vectors -------------------------------------------------


def frequency_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequency codes of the wide model's five categorical columns."""
    return feat.category_codes(_clean(spark, base_dir), feat.WIDE_CATEGORIES, "frequency")


def alphabet_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alphabetical codes of the wide model's five categorical columns."""
    codes = feat.category_codes(_clean(spark, base_dir), feat.WIDE_CATEGORIES, "alphabet")
    return codes.select("column_name", "label", "code")


def category_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The narrow model's sorted vocabulary per categorical column, with codes."""
    codes = feat.category_codes(read_table(spark, base_dir, "admissions"), feat.NARROW_CATEGORIES, "alphabet")
    return codes.filter(F.col("label").isNotNull()).select("column_name", "label", "code")


def _wide_vectors(rows: DataFrame) -> DataFrame:
    codes = feat.category_codes(rows, feat.WIDE_CATEGORIES, "frequency")
    coded = feat.encode(rows, codes, feat.WIDE_CATEGORIES)
    cols = [f"{c}_code" for c in feat.WIDE_CATEGORIES] + list(feat.WIDE_NUMERIC)
    return coded.select(feat.feature_array(cols).alias("features"), "billing_amount")


def feature_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each cleaned admission as the wide eight-number feature vector."""
    return _wide_vectors(_clean(spark, base_dir))


def _standardized(spark: SparkSession, base_dir: str, ddof: int) -> DataFrame:
    vectors = feature_vectors(spark, base_dir)
    means, stds = feat.fit_standardizer(vectors, "features", 8, ddof=ddof)
    return feat.standardize(vectors, "features", means, stds, "features_scaled").select(
        "features_scaled", "billing_amount"
    )


def standardized_features_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wide feature vectors standardised by mean and sample deviation."""
    return _standardized(spark, base_dir, ddof=1)


def standardized_features_population(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wide feature vectors standardised by mean and population deviation."""
    return _standardized(spark, base_dir, ddof=0)


def age_expansion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Age and its degree-two terms for every admission with an age."""
    adm = read_table(spark, base_dir, "admissions").filter(F.col("age").isNotNull()).select("age")
    return feat.age_terms(adm)


# --- splits -------------------------------------------------------------------------------


def random_split(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """Cleaned admissions tagged train or test at random (80/20) with a seed."""
    return feat.split_random(_clean(spark, base_dir), 0.2, seed).select("part", *feat.SPLIT_COLUMNS)


def exact_split(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """Cleaned admissions tagged train, validation or test with exact sizes."""
    split = feat.split_exact(_clean(spark, base_dir), feat.mlp_split_sizes(0.2, 0.1), seed)
    return split.select("part", *feat.SPLIT_COLUMNS)


# --- tree models ---------------------------------------------------------------------------


def fit_wide_gbt(spark: SparkSession, base_dir: str, seed: int = 42, trees: int = 20):
    """Split the cleaned rows and fit the wide tree model on the training part."""
    split = feat.split_random(_clean(spark, base_dir), 0.2, seed).checkpoint()
    train = split.filter(F.col("part") == "train").drop("part")
    test = split.filter(F.col("part") == "test").drop("part")
    return models.train_wide_gbt(train, trees=trees, seed=seed), train, test


def train_wide_gbt(
    spark: SparkSession, base_dir: str, model_path: str | None = None, metrics_path: str | None = None
) -> DataFrame:
    """Train the wide tree model on an 80/20 split; save it and its held-out metrics."""
    model, train, test = fit_wide_gbt(spark, base_dir)
    models.save_model(model, model_path or scratch_path(spark, "models/wide-gbt"))
    # Every cleaned row has a bill and every test row gets a prediction, so the
    # error aggregate's row count is the test count.
    metrics = prediction_error(models.score(model, test), models.LABEL, "prediction").select(
        "mae",
        "rmse",
        "r2",
        F.lit("distributed_training_success").alias("status"),
        F.lit(train.count()).cast("bigint").alias("train_rows"),
        F.col("n").alias("test_rows"),
    )
    metrics_path = metrics_path or scratch_path(spark, "models/wide-gbt-metrics")
    write_report_json(metrics.coalesce(1), metrics_path)
    return spark.read.schema(metrics.schema).json(metrics_path)


def train_narrow_gbt(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Train the narrow tree model on all qualifying rows and report in-sample error."""
    rows = _narrow_rows(spark, base_dir)
    model = models.train_narrow_gbt(rows)
    models.save_model(model, model_path or scratch_path(spark, "models/narrow-gbt"))
    scored = models.score(model, models.narrow_label(rows), keep=["label"])
    err = models.regression_metrics(scored, label="label")
    return err.select(F.lit(rows.count()).cast("bigint").alias("training_rows"), "mae", "r2")


def score_admissions(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Score the cleaned admissions with the saved wide tree model.

    Without a saved model one is trained and saved first.
    """
    if model_path is None:
        model_path = scratch_path(spark, "models/wide-gbt")
        model, _, _ = fit_wide_gbt(spark, base_dir)
        models.save_model(model, model_path)
    model = models.load_model(model_path)
    return models.score(model, _clean(spark, base_dir))


def score_event_stream(
    spark: SparkSession, base_dir: str, model_path: str | None = None, sink: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Score the event topic as a stream with the saved narrow tree model.

    The model is loaded once and applied to every micro-batch; the file sink
    and checkpoint make each record scored exactly once across restarts.
    """
    if model_path is None:
        model_path = scratch_path(spark, "models/narrow-gbt")
        models.save_model(models.train_narrow_gbt(_narrow_rows(spark, base_dir)), model_path)
    model = models.load_model(model_path)
    sink = sink or scratch_path(spark, "event-scores")
    checkpoint = checkpoint or scratch_path(spark, "event-scores-checkpoint")
    events = parse_events(read_table_stream(spark, base_dir, "event_messages"))
    scored = models.score(model, events, keep=["msg_partition", "msg_offset"])
    query = (
        scored.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(sink)
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.parquet(sink)


# --- neural models ---------------------------------------------------------------------------


def fit_narrow_mlp(spark: SparkSession, base_dir: str, seed: int = 42) -> tuple[mlp.MLPModel, DataFrame]:
    rows = _narrow_rows(spark, base_dir)
    parts = feat.split_exact(rows, feat.mlp_split_sizes(0.2, 0.2), seed).checkpoint()
    model = mlp.train(parts, list(feat.NARROW_CATEGORIES), ["age"], cfg=mlp.NARROW)
    return model, parts


def _part_counts(parts: DataFrame) -> dict:
    return {r["part"]: r["n"] for r in parts.groupBy("part").agg(F.count(F.lit(1)).alias("n")).collect()}


def train_narrow_mlp(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Train the narrow network, save it with its vocabulary, report test error."""
    model, parts = fit_narrow_mlp(spark, base_dir)
    path = model_path or scratch_path(spark, "models/narrow-mlp")
    mlp.save(model, path)
    category_vocabulary(spark, base_dir).write.mode("overwrite").parquet(f"{path}/vocabulary")
    counts = _part_counts(parts)
    test = parts.filter(F.col("part") == "test")
    err = models.regression_metrics(mlp.score(model, test))
    return err.select(
        F.lit(counts.get("train", 0)).cast("bigint").alias("train_rows"),
        F.lit(counts.get("validation", 0)).cast("bigint").alias("validation_rows"),
        F.lit(counts.get("test", 0)).cast("bigint").alias("test_rows"),
        "mae",
        "rmse",
        "r2",
    )


def fit_wide_mlp(rows: DataFrame, seed: int = 42, validation: float = 0.1) -> tuple[mlp.MLPModel, DataFrame]:
    parts = feat.split_exact(rows, feat.mlp_split_sizes(0.2, validation), seed).checkpoint()
    model = mlp.train(parts, list(feat.WIDE_CATEGORIES), list(feat.WIDE_NUMERIC), cfg=mlp.WIDE)
    return model, parts


def train_wide_mlp(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Train the wide network with validation and early stopping; save the best
    weights and the test metrics; return the error per epoch."""
    model, parts = fit_wide_mlp(_clean(spark, base_dir))
    path = model_path or scratch_path(spark, "models/wide-mlp")
    mlp.save(model, path)
    test = parts.filter(F.col("part") == "test")
    write_report_json(models.regression_metrics(mlp.score(model, test)).coalesce(1), f"{path}/metrics")
    return mlp.history_frame(spark, model)


def score_admissions_mlp(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Score admissions that have an age with the saved narrow network."""
    if model_path is None:
        model_path = scratch_path(spark, "models/narrow-mlp")
        model, _ = fit_narrow_mlp(spark, base_dir)
        mlp.save(model, model_path)
    model = mlp.load(spark, model_path)
    rows = read_table(spark, base_dir, "admissions").filter(F.col("age").isNotNull())
    return mlp.score(model, rows, keep=["age", "gender", "medical_condition", "admission_type", "billing_amount"])


def compare_cost_models(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """The wide tree and wide neural models trained on the same rows and
    measured on the same held-out rows."""
    split = feat.split_random(_clean(spark, base_dir), 0.2, seed).checkpoint()
    train = split.filter(F.col("part") == "train").drop("part")
    test = split.filter(F.col("part") == "test").drop("part")
    # The network also needs rows to stop early by; neither model trains on them.
    parts = feat.split_exact(train, feat.mlp_split_sizes(0.0, 0.1), seed).checkpoint()
    gbt = models.train_wide_gbt(parts.filter(F.col("part") == "train").drop("part"), seed=seed)
    net = mlp.train(parts, list(feat.WIDE_CATEGORIES), list(feat.WIDE_NUMERIC), cfg=mlp.WIDE)
    rows = []
    for name, scored in (("wide_gbt", models.score(gbt, test)), ("wide_mlp", mlp.score(net, test))):
        m = models.regression_metrics(scored).first()
        rows.append((name, m["mae"], m["rmse"], m["r2"]))
    n_test = test.count()
    return spark.createDataFrame(
        [(name, n_test, mae, rmse, r2) for name, mae, rmse, r2 in rows],
        "model string, test_rows bigint, mae double, rmse double, r2 double",
    )


def differing(a: Callable[[DataFrame], DataFrame], b: Callable[[DataFrame], DataFrame], rows: DataFrame) -> tuple[int, int]:
    """How many ``rows`` there are, and how many get another prediction from ``b`` than from ``a``.

    Each row gets both predictions where it is, so none has to be stored and found again.
    """
    both = b(a(rows).withColumnRenamed("prediction", "_p1")).withColumnRenamed("prediction", "_p2")
    return tuple(both.agg(F.count("*"), F.count_if(~F.col("_p1").eqNullSafe(F.col("_p2")))).first())


def model_reload_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Save every cost model, load it back and count rows whose prediction changed."""
    cleaned = _clean(spark, base_dir)
    narrow = read_table(spark, base_dir, "admissions").filter(F.col("age").isNotNull())
    results = []
    wide_gbt, _, _ = fit_wide_gbt(spark, base_dir)
    path = models.save_model(wide_gbt, scratch_path(spark, "models/wide-gbt"))
    loaded = models.load_model(path)
    results.append(("wide_gbt", *differing(lambda d: models.score(wide_gbt, d), lambda d: models.score(loaded, d), cleaned)))

    narrow_gbt = models.train_narrow_gbt(_narrow_rows(spark, base_dir))
    path = models.save_model(narrow_gbt, scratch_path(spark, "models/narrow-gbt"))
    loaded = models.load_model(path)
    results.append(
        ("narrow_gbt", *differing(lambda d: models.score(narrow_gbt, d), lambda d: models.score(loaded, d), narrow))
    )

    narrow_net, _ = fit_narrow_mlp(spark, base_dir)
    path = mlp.save(narrow_net, scratch_path(spark, "models/narrow-mlp"))
    loaded_net = mlp.load(spark, path)
    results.append(
        ("narrow_mlp", *differing(lambda d: mlp.score(narrow_net, d), lambda d: mlp.score(loaded_net, d), narrow))
    )

    wide_net, _ = fit_wide_mlp(cleaned)
    path = mlp.save(wide_net, scratch_path(spark, "models/wide-mlp"))
    loaded_wide = mlp.load(spark, path)
    results.append(("wide_mlp", *differing(lambda d: mlp.score(wide_net, d), lambda d: mlp.score(loaded_wide, d), cleaned)))

    return spark.createDataFrame(results, "model string, rows_compared bigint, rows_differing bigint")
