"""How far to trust the final model, and which model to take: cross-validation over time_ids,
ranges around its forecasts, a choice among presets and losses, and what further features add
to its holdout accuracy.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvol.functions.metrics import rmspe, score_columns
from tickvol.functions.prices import row_id
from tickvol.operators.ordering import ordered_holdout, ordered_positions
from tickvol.operators.stats import TRADE_STAT_COLUMNS, trade_stats
from tickvol.plans.common import clean_trades
from tickvol.plans.features import (
    MISSING,
    fill_missing,
    late_window_features,
    scoring_set,
    training_set,
)
from tickvol.plans.models import (
    PRESETS,
    fit_trees,
    fitted_model,
    holdout_split,
    model_store,
    save_model,
    score,
    together,
)
from tickvol.session import checkpointed
from tickvol.sources.schemas import FEATURE_COLUMNS

KEYS = ["stock_id", "time_id"]
LATE_COLUMNS = tuple(f"late_{c}" for c in FEATURE_COLUMNS)
FEATURE_SETS = {
    "book": FEATURE_COLUMNS,
    "book_trades": (*FEATURE_COLUMNS, *TRADE_STAT_COLUMNS),
    "all": (*FEATURE_COLUMNS, *TRADE_STAT_COLUMNS, *LATE_COLUMNS),
}


def time_folds(spark: SparkSession, rows: DataFrame, folds: int = 5) -> DataFrame:
    """``(time_id, fold)``: the distinct time_ids of ``rows``, ascending, cut into consecutive
    folds numbered from 1 whose sizes differ by at most one, larger folds first."""
    times = ordered_positions(spark, rows.select("time_id").distinct(), ["time_id"])
    size, larger = divmod(times.count(), folds)
    at, border = F.col("_pos") - 1, larger * (size + 1)
    fold = F.when(at < border, F.floor(at / (size + 1))).otherwise(
        F.floor((at - border) / max(size, 1)) + larger
    )
    return times.select("time_id", (fold + 1).cast("int").alias("fold"))


def cross_validated_metrics(spark: SparkSession, root: str, folds: int = 5) -> DataFrame:
    """Per fold of time_ids: the sizes, R² and RMSPE of the final model's preset, fitted on
    the other folds' buckets and applied to the fold's own. No rows if there is one fold."""
    rows = fill_missing(training_set(spark, root))
    rows = checkpointed(spark, rows)
    rows = checkpointed(spark, rows.join(time_folds(spark, rows, folds), "time_id"))
    sizes = dict(rows.groupBy("fold").count().collect())
    parts = sorted(sizes) if len(sizes) > 1 else []
    models = together(
        spark,
        [lambda k=k: fit_trees(rows.where(F.col("fold") != k), "shallow", at_once=len(parts)) for k in parts],
    )
    scored = [
        model.transform(rows.where(F.col("fold") == k)).select("fold", "time_id", "target", "prediction")
        for k, model in zip(parts, models, strict=True)
    ] or [rows.where(F.lit(False)).select("fold", "time_id", "target", F.col("target").alias("prediction"))]
    return (
        reduce(DataFrame.union, scored)
        .groupBy("fold")
        .agg(
            F.count_distinct("time_id").alias("n_times"),
            F.count(F.lit(1)).alias("n_holdout"),
            *score_columns(),
        )
        .select(
            "fold", "n_times", (F.lit(sum(sizes.values())) - F.col("n_holdout")).cast("bigint").alias("n_train"),
            "n_holdout", "n_skipped", "r2", "rmspe",
        )
    )


def feature_set_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Holdout accuracy of the final model's preset on the book features, with the trade
    statistics, and with the features of each bucket's last 300 seconds too."""
    late = late_window_features(spark, root).withColumnsRenamed(
        dict(zip(FEATURE_COLUMNS, LATE_COLUMNS, strict=True))
    )
    rows = (
        holdout_split(spark, root)
        .join(trade_stats(clean_trades(spark, root)), KEYS, "left")
        .join(late, KEYS, "left")
        .select(*KEYS, "part", "target", *[F.col(c).cast("double") for c in FEATURE_SETS["all"]])
        .na.fill(MISSING)
    )
    rows = checkpointed(spark, rows)
    train, hold = (rows.where(F.col("part") == p) for p in ("train", "holdout"))
    wider = [name for name in FEATURE_SETS if name != "book"]
    models = together(
        spark,
        [
            lambda: fitted_model(spark, root, "shallow", at_once=len(FEATURE_SETS)),
            *[
                lambda name=name: fit_trees(train, "shallow", FEATURE_SETS[name], at_once=len(FEATURE_SETS))
                for name in wider
            ],
        ],
    )
    n_train = train.count()
    return reduce(
        DataFrame.union,
        [
            model.transform(hold)
            .agg(F.count(F.lit(1)).alias("n_holdout"), *score_columns())
            .select(
                F.lit(name).alias("feature_set"),
                F.lit(len(FEATURE_SETS[name])).alias("n_features"),
                F.lit(n_train).cast("bigint").alias("n_train"),
                "n_holdout", "n_skipped", "r2", "rmspe",
            )
            for name, model in zip(["book", *wider], models, strict=True)
        ],
    )


def _by_last_times(spark: SparkSession, rows: DataFrame, share: float = 0.2) -> tuple[DataFrame, DataFrame]:
    """``rows`` (of a stored table) of the earlier time_ids, and those of the last
    ``ceil(share * t)`` of all ``t``."""
    times = ordered_holdout(spark, rows.select("time_id").distinct(), share, ("time_id",))
    marked = rows.join(times.select("time_id", F.col("part").alias("_times")), "time_id")
    marked = checkpointed(spark, marked)
    return tuple(marked.where(F.col("_times") == p).drop("_times") for p in ("train", "holdout"))


def relative_margin(spark: SparkSession, scored: DataFrame, coverage: float) -> float | None:
    """The smallest multiple of the prediction that holds the error of enough rows of ``scored``
    (``row_id``, ``target``, ``prediction``) for ranges that wide to hold a new row's target with the
    given probability. None if no multiple does."""
    error = F.abs(F.col("target") - F.col("prediction"))
    multiple = F.when(error == 0, 0.0).otherwise(F.coalesce(F.try_divide(error, F.abs("prediction")), F.lit(math.inf)))
    ranked = ordered_positions(spark, scored.select("row_id", multiple.alias("multiple")), ["multiple", "row_id"])
    needed = math.ceil(Fraction(str(coverage)) * (ranked.count() + 1))
    found = ranked.where(F.col("_pos") == needed).first()
    return found.multiple if found and found.multiple < math.inf else None


def forecast_intervals(spark: SparkSession, root: str, coverage: float = 0.9) -> DataFrame:
    """The final model's forecast for every requested bucket, within a range that holds the true
    value in ``coverage`` of cases.

    The model is fitted without the last fifth of the time_ids, and its errors there set the
    width of all ranges in proportion to the forecast. These calibration buckets are
    returned too, with their label. Ranges are null if too few buckets could be compared; with
    a single time_id there is nothing to fit on, and no rows.
    """
    fit, held = _by_last_times(spark, checkpointed(spark, fill_missing(training_set(spark, root))))
    if fit.isEmpty():
        return spark.createDataFrame(
            [], "part string, row_id string, label double, target double, lower double, upper double"
        )
    model = fit_trees(fit, "shallow")
    scored = checkpointed(spark, model.transform(held).select(row_id().alias("row_id"), "target", "prediction"))
    margin = F.lit(relative_margin(spark, scored, coverage)).cast("double") * F.abs("target")
    known = scored.select(
        F.lit("calibration").alias("part"), "row_id", F.col("target").alias("label"), F.col("prediction").alias("target")
    )
    asked = score(model, scoring_set(spark, root)).select(
        F.lit("request").alias("part"), "row_id", F.lit(None).cast("double").alias("label"), "target"
    )
    both = known.unionByName(asked)
    return both.select("*", (F.col("target") - margin).alias("lower"), (F.col("target") + margin).alias("upper"))


def model_selection(spark: SparkSession, root: str) -> DataFrame:
    """Validation RMSPE of each preset with squared errors, as they are and relative to the label,
    and the holdout RMSPE of the best one.

    Candidates are fitted on the earlier time_ids of the training part and compared on its last
    fifth. The best is fitted again on the whole training part and saved as the model ``selected``
    (``models.model_path``), which ``score_requests`` takes. Only then is the holdout read.
    """
    rows = holdout_split(spark, root)
    train, hold = (
        rows.where(F.col("part") == p).withColumns({"squared": F.lit(1.0), "relative": F.try_divide(F.lit(1.0), F.pow("target", 2))})
        for p in ("train", "holdout")
    )
    fit, check = _by_last_times(spark, train)
    n_fit, n_check = fit.count(), check.count()

    def fitted(preset: str, loss: str, on: DataFrame, at_once: int = 1) -> PipelineModel | None:
        weighed = on.where(F.col(loss).isNotNull())  # relative errors of labels of 0 don't count
        return None if weighed.isEmpty() else fit_trees(weighed, preset, weight=loss, at_once=at_once)

    def error(model: PipelineModel | None, on: DataFrame) -> float | None:
        return model and model.transform(on).agg(rmspe()).first()[0]

    choices = [(preset, loss) for preset in PRESETS for loss in ("squared", "relative")]
    models = together(spark, [lambda c=c: fitted(*c, fit, len(choices)) for c in choices])
    errors = {c: error(m, check) for c, m in zip(choices, models, strict=True)}
    usable = [c for c in choices if errors[c] is not None]
    best = min(usable, key=errors.get, default=None)
    final = None
    if best:
        model = fitted(*best, train)
        save_model(model, model_store(spark, root, "selected"), {"root": root, "preset": best[0], "loss": best[1]})
        final = error(model, hold)
    return spark.createDataFrame(
        [(*c, n_fit, n_check, errors[c], c == best, final if c == best else None) for c in choices],
        "model string, loss string, n_fit long, n_validation long, validation_rmspe double, chosen boolean, holdout_rmspe double",
    )
