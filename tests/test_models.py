"""Both boosted-tree presets on a planted signal, and save/load of the fitted model."""

import io
import tempfile
from contextlib import redirect_stdout

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tests.golden import golden_book
from tickvol.functions.metrics import score_columns
from tickvol.operators.ordering import ordered_holdout
from tickvol.plans import models
from tickvol.plans.models import pipeline
from tickvol.sources.schemas import FEATURE_COLUMNS


@pytest.fixture(scope="module")
def planted(spark):
    """Made-up training rows: 2,000 buckets whose label depends on log_return2 only."""
    rng = np.random.default_rng(42)
    n = 2000
    x = rng.uniform(0.001, 0.02, size=(n, len(FEATURE_COLUMNS)))
    y = 0.002 + 0.8 * x[:, 2] + rng.normal(0, 0.0002, size=n)
    # Every stock spans the whole range of the signal, so the ordered holdout is fair.
    rows = [
        (int(i % 20), int(i // 20), float(y[i]), *[float(v) for v in x[i]]) for i in range(n)
    ]
    schema = "stock_id int, time_id int, target double, " + ", ".join(
        f"{c} double" for c in FEATURE_COLUMNS
    )
    df = spark.createDataFrame(rows, schema)
    return ordered_holdout(spark, df).cache()


@pytest.mark.parametrize("preset", ["deep", "shallow"])
def test_preset_recovers_planted_signal(spark, planted, preset):
    train = planted.where("part = 'train'")
    hold = planted.where("part = 'holdout'")
    model = pipeline(preset).fit(train)
    pred = model.transform(hold)
    mean_target = train.agg(F.avg("target")).first()[0]
    m = pred.agg(*score_columns()).first()
    base = pred.withColumn("prediction", F.lit(mean_target)).agg(*score_columns()).first()
    assert m.r2 > 0.5
    assert m.rmspe < base.rmspe
    importances = model.stages[-1].featureImportances.toArray()
    assert int(np.argmax(importances)) == FEATURE_COLUMNS.index("log_return2")
    assert abs(importances.sum() - 1) < 1e-9 and importances.min() >= 0
    if preset == "shallow":
        path = tempfile.mkdtemp(prefix="tickvol-model-") + "/m"
        model.write().save(path)
        again = PipelineModel.load(path).transform(hold).select("stock_id", "time_id", "prediction")
        first = pred.select("stock_id", "time_id", "prediction")
        assert sorted(again.collect()) == sorted(first.collect())


def test_pipeline_runs_without_python_evaluation(spark, planted):
    model = pipeline("shallow").fit(planted.where("part = 'train'").limit(50))
    buf = io.StringIO()
    with redirect_stdout(buf):
        model.transform(planted).explain()
    assert "BatchEvalPython" not in buf.getvalue() and "ArrowEvalPython" not in buf.getvalue()


def test_holdout_reports_agree(spark, data_dir):
    from tickvol.plans import models

    root = f"{data_dir}/sf0.001"
    board = {r.model: r for r in models.holdout_leaderboard(spark, root).collect()}
    assert set(board) == {"naive", "deep", "shallow"}
    assert len({(r.n_holdout, r.n_skipped) for r in board.values()}) == 1
    naive = models.naive_holdout_score(spark, root).first()
    assert board["naive"].rmspe == pytest.approx(naive.rmspe)
    shallow = models.holdout_metrics_shallow(spark, root).first()
    preds = models.holdout_predictions(spark, root, "shallow")
    again = preds.agg(*score_columns()).first()
    assert preds.count() == shallow.n_holdout == board["shallow"].n_holdout
    assert again.rmspe == pytest.approx(shallow.rmspe) and board["shallow"].rmspe == pytest.approx(shallow.rmspe)
    split = models.ordered_holdout(spark, root).groupBy("part").count().collect()
    assert {r.part: r["count"] for r in split} == {"train": shallow.n_train, "holdout": shallow.n_holdout}
    for preset in ("deep", "shallow"):
        imp = models.feature_importance(spark, root, preset).orderBy("position").collect()
        assert [r.position for r in imp] == list(range(1, 10))
        assert [r.feature for r in imp] == list(FEATURE_COLUMNS)
        assert all(r.importance_score >= 0 for r in imp)
        trees = models.fitted_model(spark, root, preset).stages[-1].trees
        if any(t.numNodes > 1 for t in trees):
            assert sum(r.importance_score for r in imp) == pytest.approx(1.0)
        else:
            # No tree could split (too few rows per leaf), so nothing has importance.
            assert sum(r.importance_score for r in imp) == 0


def test_split_follows_changed_labels(spark, tmp_path):
    root = str(tmp_path)
    golden_book(spark).write.parquet(f"{root}/book_train.parquet")
    for n in (10, 5):
        labels = spark.createDataFrame([(0, t, 0.1) for t in range(n)], "stock_id int, time_id int, target double")
        labels.write.mode("overwrite").parquet(f"{root}/train_targets.parquet")
        assert models.holdout_split(spark, root).count() == n


def test_boosting_partitions_follow_rows_and_cores():
    few, many = models.TASK_ROWS
    assert models.boosting_partitions(0, 12) == models.boosting_partitions(few, 12) == 1
    assert models.boosting_partitions(100 * few, 12) == 12
    assert models.boosting_partitions(100 * few, 12, at_once=5) == 2
    assert models.boosting_partitions(100 * many, 12) == 100


def test_fit_deals_scattered_rows_into_few_partitions(spark, planted, monkeypatch):
    seen = []

    class Recorded:
        def fit(self, rows):
            seen.append((rows.rdd.getNumPartitions(), rows.count()))

    monkeypatch.setattr(models, "pipeline", lambda *a: Recorded())
    models.fit_trees(planted.repartition(64), "shallow")
    assert seen == [(1, 2000)]


def test_requests_are_scored_once(spark, tmp_path):
    root = str(tmp_path)
    for split in ("train", "test"):
        golden_book(spark).write.parquet(f"{root}/book_{split}.parquet")
    keys = "stock_id int, time_id int"
    spark.createDataFrame([(0, t, 0.1) for t in range(10)], f"{keys}, target double").write.parquet(f"{root}/train_targets.parquet")
    asked = [(0, t, f"0-{t}") for t in range(4)]
    spark.createDataFrame(asked, f"{keys}, row_id string").write.parquet(f"{root}/test_requests.parquet")
    fitted = models.train_and_predict(spark, root)
    loaded = models.score_requests(spark, root, models.model_path(spark, root))
    written = models.read_predictions_csv(spark, models.predictions_store(spark, root))
    for preds in (fitted, loaded):
        assert preds.inputFiles() == []  # the rows as written, not the book again
        assert sorted(preds.collect()) == sorted(written.collect())
    assert written.count() == len(asked)
