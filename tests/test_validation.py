"""Cross-validation folds and the comparison of feature sets."""

import math
import os
import random

import pytest

from tickvol.plans import models, validation


def test_folds_are_consecutive_and_even(spark):
    # Made-up time_ids with gaps and repeats.
    rows = spark.createDataFrame([(t * 3,) for t in range(12)] * 2, "time_id int")
    folds = {r.time_id: r.fold for r in validation.time_folds(spark, rows).collect()}
    assert [folds[t * 3] for t in range(12)] == [1, 1, 1, 2, 2, 2, 3, 3, 4, 4, 5, 5]
    few = validation.time_folds(spark, rows.where("time_id < 9"))
    assert sorted(map(tuple, few.collect())) == [(0, 1), (3, 2), (6, 3)]


def test_validation_jobs_cover_all_labels(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    folds = validation.cross_validated_metrics(spark, root).collect()
    n = spark.read.parquet(f"{root}/train_targets.parquet").distinct().count()
    assert sum(r.n_holdout for r in folds) == n
    assert {r.n_train + r.n_holdout for r in folds} == {n}
    sets = {r.feature_set: r for r in validation.feature_set_comparison(spark, root).collect()}
    assert {k: r.n_features for k, r in sets.items()} == {"book": 9, "book_trades": 23, "all": 32}
    assert len({(r.n_train, r.n_holdout, r.n_skipped) for r in sets.values()}) == 1


@pytest.mark.parametrize("coverage", [0.5, 0.9, 1.0])
def test_margin_is_the_smallest_that_holds_enough_errors(spark, coverage):
    rng = random.Random(3)
    # Made-up labels and predictions, some of them equal and one prediction of 0.
    rows = [(f"0-{i}", rng.random(), rng.random()) for i in range(40)] + [("1-1", 0.5, 0.5), ("1-2", 0.5, 0.0)]
    found = validation.relative_margin(spark, spark.createDataFrame(rows, "row_id string, target double, prediction double"), coverage)
    multiples = sorted(0 if y == p else abs(y - p) / p if p else math.inf for _, y, p in rows)
    needed = math.ceil(coverage * (len(rows) + 1))
    expected = multiples[needed - 1] if needed <= len(rows) else None
    assert found == (None if coverage == 1 else pytest.approx(expected))


def test_ranges_hold_the_labels_and_the_chosen_model_is_saved(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    rows = validation.forecast_intervals(spark, root).collect()
    known = [r for r in rows if r.part == "calibration"]
    requests = spark.read.parquet(f"{root}/test_requests.parquet").select("row_id").distinct().count()
    assert len(rows) - len(known) == requests and all(r.label is None for r in rows if r.part == "request")
    if known[0].lower is not None:
        assert sum(r.lower - 1e-12 <= r.label <= r.upper + 1e-12 for r in known) >= 0.9 * len(known)

    choices = validation.model_selection(spark, root).collect()
    assert len(choices) == 4 and len({(r.n_fit, r.n_validation) for r in choices}) == 1
    best = min(choices, key=lambda r: r.validation_rmspe)
    assert [r.chosen for r in choices] == [r is best for r in choices]
    assert [r.holdout_rmspe is not None for r in choices] == [r.chosen for r in choices]
    saved = models.model_path(spark, root, "selected")
    assert models.score_requests(spark, root, saved, out=f"{saved}-scored").count() == requests
