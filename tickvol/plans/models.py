"""Boosted-tree volatility models: holdout evaluation, importances, training and scoring.

Two presets of Spark's distributed gradient-boosted trees, both with squared error, seed 42
and 100 rounds: 'deep' (depth 6, learning rate 0.3) and 'shallow' (depth 5, learning rate
0.1, at least 20 rows per leaf), which makes the final predictions. Models train on the
'train' part of the ordered holdout only and are never refitted on the holdout.

Boosting runs many passes over its input, so the design matrix is checkpointed to the
shared folder before fitting, in as few partitions as keep the cluster busy (``fit_trees``); fitted
models are kept per session and input so the reports that share a model fit it once. Both are
replaced when the input files change.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvol.functions.metrics import score_columns
from tickvol.operators.ordering import ordered_holdout as split_holdout
from tickvol.operators.volatility import bucket_volatility
from tickvol.plans.common import labels, placeable_book
from tickvol.plans.features import fill_missing, scoring_set, training_set
from tickvol.session import checkpointed, shared_dir
from tickvol.sources.reuse import fingerprint
from tickvol.sources.schemas import FEATURE_COLUMNS
from tickvol.sources.storage import VersionedTable
from tickvol.sources.tables import source_path

KEYS = ["stock_id", "time_id"]

PRESETS = {
    "deep": dict(maxIter=100, maxDepth=6, stepSize=0.3, maxBins=256, seed=42),
    "shallow": dict(maxIter=100, maxDepth=5, stepSize=0.1, minInstancesPerNode=20, maxBins=255, seed=42),
}

# A boosting pass over fewer rows is over sooner than its task has started; more rows would strain
# a task's memory.
TASK_ROWS = 5_000, 500_000

# Each with the fingerprint of the input files that it was made from.
_fitted: dict[tuple, tuple[str, PipelineModel]] = {}
_splits: dict[tuple, tuple[str, DataFrame]] = {}


def _inputs(spark: SparkSession, root: str) -> str:
    return fingerprint(spark, [source_path(spark, root, t) for t in ("book_train", "train_targets")], {})


def pipeline(preset: str, inputs: tuple[str, ...] = FEATURE_COLUMNS, weight: str | None = None) -> Pipeline:
    """Assemble the filled features (the nine of a bucket by default) in order, then boost. Squared
    errors count as the column ``weight`` says, if there is one."""
    assembler = VectorAssembler(inputCols=list(inputs), outputCol="features")
    gbt = GBTRegressor(
        featuresCol="features",
        labelCol="target",
        predictionCol="prediction",
        lossType="squared",
        checkpointInterval=10,
        **PRESETS[preset],
        **({"weightCol": weight} if weight else {}),
    )
    return Pipeline(stages=[assembler, gbt])


def boosting_partitions(rows: int, cores: int, at_once: int = 1) -> int:
    """Into how many partitions to cut the rows of one of ``at_once`` models that are fitted side
    by side on ``cores``."""
    least, most = TASK_ROWS
    busy = min(max(1, cores // at_once), math.ceil(rows / least))
    return max(1, busy, math.ceil(rows / most))


def fit_trees(
    rows: DataFrame,
    preset: str,
    inputs: tuple[str, ...] = FEATURE_COLUMNS,
    weight: str | None = None,
    at_once: int = 1,
) -> PipelineModel:
    """Fit ``pipeline`` on all ``rows`` (of a stored table).

    A model takes hundreds of short passes, in each of which every partition starts two tasks and
    shuffles a histogram of all features, however few rows it has. The rows are therefore first
    dealt evenly over ``boosting_partitions``.
    """
    spark = rows.sparkSession
    n = boosting_partitions(rows.count(), spark.sparkContext.defaultParallelism, at_once)
    dealt = rows.select("target", *inputs, *([weight] if weight else [])).repartition(n)
    return pipeline(preset, inputs, weight).fit(checkpointed(spark, dealt))


def together(spark: SparkSession, fits: list[Callable[[], PipelineModel]]) -> list[PipelineModel]:
    """The models of one job don't depend on each other, so they are fitted at the same time: small
    boosting steps of one fill the gaps that another leaves on the cluster."""
    started = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max(1, len(fits))) as pool:
        return [f.result() for f in [pool.submit(started(fit)) for fit in fits]]


def ordered_holdout(
    spark: SparkSession, root: str, share: float = 0.2, order: tuple[str, ...] = tuple(KEYS)
) -> DataFrame:
    """``(stock_id, time_id, part)`` over the distinct labels, last fifth in ``order`` held out."""
    return split_holdout(spark, labels(spark, root).select(*KEYS), share, order).select(*KEYS, "part")


def holdout_split(spark: SparkSession, root: str, share: float = 0.2) -> DataFrame:
    """Training set rows, features filled with -999, tagged with their part (checkpointed)."""
    key, made_from = (spark.sparkContext.applicationId, root, share), _inputs(spark, root)
    if key not in _splits or _splits[key][0] != made_from:
        if key in _splits:
            _splits[key][1].unpersist()
        rows = fill_missing(training_set(spark, root))
        tagged = split_holdout(spark, rows, share)
        # Reliable checkpoint first, so a lost executor recomputes from the shared folder;
        # the in-memory copy serves all models and reports.
        _splits[key] = made_from, checkpointed(spark, tagged).cache()
    return _splits[key][1]


def fitted_model(
    spark: SparkSession, root: str, preset: str, share: float = 0.2, at_once: int = 1
) -> PipelineModel:
    key, made_from = (spark.sparkContext.applicationId, root, preset, share), _inputs(spark, root)
    if key not in _fitted or _fitted[key][0] != made_from:
        train = holdout_split(spark, root, share).where(F.col("part") == "train")
        _fitted[key] = made_from, fit_trees(train, preset, at_once=at_once)
    return _fitted[key][1]


def holdout_predictions(spark: SparkSession, root: str, preset: str = "shallow") -> DataFrame:
    """Per holdout bucket: keys, label and the preset's prediction."""
    hold = holdout_split(spark, root).where(F.col("part") == "holdout")
    return fitted_model(spark, root, preset).transform(hold).select(
        *KEYS, "target", F.col("prediction").cast("double").alias("prediction")
    )


def holdout_metrics(spark: SparkSession, root: str, preset: str) -> DataFrame:
    """One row: model, n_train, n_holdout, n_skipped, r2, rmspe."""
    n_train = holdout_split(spark, root).where(F.col("part") == "train").count()
    return holdout_predictions(spark, root, preset).agg(
        F.count(F.lit(1)).alias("n_holdout"), *score_columns()
    ).select(
        F.lit(preset).alias("model"),
        F.lit(n_train).cast("bigint").alias("n_train"),
        "n_holdout",
        "n_skipped",
        "r2",
        "rmspe",
    )


def holdout_metrics_deep(spark: SparkSession, root: str) -> DataFrame:
    return holdout_metrics(spark, root, "deep")


def holdout_metrics_shallow(spark: SparkSession, root: str) -> DataFrame:
    return holdout_metrics(spark, root, "shallow")


def holdout_predictions_shallow(spark: SparkSession, root: str) -> DataFrame:
    return holdout_predictions(spark, root, "shallow")


def naive_holdout_rows(spark: SparkSession, root: str) -> DataFrame:
    """Holdout labels with the naive forecast of their bucket (null when it has none)."""
    hold = ordered_holdout(spark, root).where(F.col("part") == "holdout")
    lab = labels(spark, root).select(*KEYS, "target")
    rv = bucket_volatility(placeable_book(spark, root)).select(*KEYS, F.col("rv").alias("prediction"))
    return hold.join(lab, KEYS, "inner").join(rv, KEYS, "left")


def naive_holdout_score(spark: SparkSession, root: str) -> DataFrame:
    """The naive forecast on the holdout buckets: the baseline the models must beat.

    Holdout rows without a forecast are counted in ``n_missing`` and left out of the
    metrics.
    """
    return naive_holdout_rows(spark, root).agg(
        F.count(F.lit(1)).alias("n_holdout"),
        F.count_if(F.col("prediction").isNull()).cast("bigint").alias("n_missing"),
        *score_columns(),
    )


def holdout_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Naive, deep and shallow accuracy side by side on the same holdout rows."""
    naive = naive_holdout_rows(spark, root).agg(
        F.count(F.lit(1)).alias("n_holdout"),
        F.count_if(F.col("target") == 0).cast("bigint").alias("n_skipped"),
        *score_columns()[1:],
    ).select(F.lit("naive").alias("model"), "n_holdout", "n_skipped", "rmspe", "r2")
    out, presets = naive, ("deep", "shallow")
    holdout_split(spark, root)  # made once, for both models
    together(spark, [lambda p=p: fitted_model(spark, root, p, at_once=len(presets)) for p in presets])
    for preset in presets:
        m = holdout_metrics(spark, root, preset)
        out = out.unionByName(m.select("model", "n_holdout", "n_skipped", "rmspe", "r2"))
    return out


def feature_importance(spark: SparkSession, root: str, preset: str) -> DataFrame:
    """Nine rows ``(position, feature, importance_score)`` of the fitted preset."""
    gbt = fitted_model(spark, root, preset).stages[-1]
    scores = gbt.featureImportances.toArray().tolist()
    rows = [(i + 1, name, float(scores[i])) for i, name in enumerate(FEATURE_COLUMNS)]
    return spark.createDataFrame(rows, "position int, feature string, importance_score double")


def feature_importance_deep(spark: SparkSession, root: str) -> DataFrame:
    return feature_importance(spark, root, "deep")


def feature_importance_shallow(spark: SparkSession, root: str) -> DataFrame:
    return feature_importance(spark, root, "shallow")


def model_store(spark: SparkSession, root: str, preset: str = "shallow") -> VersionedTable:
    """Saved models fitted on ``root``, one committed version per save, by preset or other name."""
    tag = hashlib.sha1(f"{root}|{preset}".encode()).hexdigest()[:16]
    return VersionedTable(spark, shared_dir(spark, "models", f"{preset}-{tag}"))


def model_path(spark: SparkSession, root: str, preset: str = "shallow") -> str | None:
    """Folder of the latest model ``train_and_predict`` saved for ``root``, if any."""
    return model_store(spark, root, preset).current_dir()


def save_model(model: PipelineModel, store: VersionedTable, metadata: dict) -> str:
    """Save ``model`` as a new committed version and return its folder."""
    path = store.next_dir()
    model.write().save(path)
    store.publish_dir(path, metadata)
    return path


def predictions_store(spark: SparkSession, root: str) -> str:
    tag = hashlib.sha1(root.encode()).hexdigest()[:16]
    return shared_dir(spark, "predictions", tag)


def score(model: PipelineModel, scoring: DataFrame, *kept: str) -> DataFrame:
    """``(row_id, target)`` for each scoring row, and the columns ``kept``."""
    return model.transform(scoring).select(
        "row_id", F.col("prediction").cast("double").alias("target"), *kept
    )


def write_predictions_csv(predictions: DataFrame, base: str, single_file: bool = False) -> str:
    """Write CSV with header ``row_id,target`` as a new version under ``base``.

    Each write goes to its own folder and is committed when complete; readers take the
    latest committed folder, so a new write replaces the previous one without anything
    being deleted or appended to. One file is produced only when ``single_file`` is set.
    Returns the folder written.
    """
    store = VersionedTable(predictions.sparkSession, base)
    path = store.next_dir()
    out = predictions.select("row_id", "target")
    if single_file:
        out = out.coalesce(1)
    out.write.mode("error").option("header", True).csv(path)
    store.publish_dir(path, {"format": "csv"})
    return path


def read_predictions_csv(spark: SparkSession, base: str) -> DataFrame:
    """The latest committed prediction CSV under ``base``."""
    path = VersionedTable(spark, base).current_dir()
    return (
        spark.read.schema("row_id string, target double")
        .option("header", True)
        .option("enforceSchema", False)
        .csv(path)
    )


def train_and_predict(
    spark: SparkSession, root: str, out: str | None = None, single_file: bool = False
) -> DataFrame:
    """Fit the shallow preset on the train part, save it, score every request and write
    the prediction CSV. Returns the predictions."""
    model = fitted_model(spark, root, "shallow")
    save_model(model, model_store(spark, root), {"root": root, "preset": "shallow"})
    preds = checkpointed(spark, score(model, scoring_set(spark, root)))  # written and returned
    write_predictions_csv(preds, out or predictions_store(spark, root), single_file)
    return preds


def score_requests(
    spark: SparkSession, root: str, model_dir: str, out: str | None = None
) -> DataFrame:
    """Score every request with a saved model, without training; also writes the CSV."""
    model = PipelineModel.load(model_dir)
    preds = checkpointed(spark, score(model, scoring_set(spark, root)))  # written and returned
    write_predictions_csv(preds, out or predictions_store(spark, root) + "-scored")
    return preds


def write_predictions(
    spark: SparkSession, root: str, out: str | None = None, single_file: bool = False
) -> DataFrame:
    """Write ``train_and_predict``'s rows as CSV and return them as read back."""
    base = out or predictions_store(spark, root)
    train_and_predict(spark, root, base, single_file)
    return read_predictions_csv(spark, base)
