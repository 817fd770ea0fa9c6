"""Tests that histogram-based boosting, used for large tables, produces the same trees as MLlib."""

import pytest
from pyspark import RDD
from pyspark.errors import IllegalArgumentException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from flybyte.ml import boosting, training
from flybyte.ml.splits import part
from flybyte.ml.training import BoostingParams, fit
from flybyte.plans.training import train_model
from flybyte.schema import LABEL
from tests.builders import TODAY, features, population

FEATURE_NAMES = ("x", "y", "flag", "constant")


def noisy_rows(spark, n_rows):
    x, y, z, noise = (F.abs(F.hash("id", lit(seed))) / 2**31 for seed in (1, 2, 3, 4))
    return spark.range(n_rows).select(
        col("id").cast("string").alias("asteroid_id"),
        when(col("id") % 4 > 0, x).alias("x"),
        (y - 0.5).alias("y"),
        (z > 0.8).cast("int").alias("flag"),
        lit(7.0).alias("constant"),
        (x + y + z + noise > 2.6).cast("int").alias(LABEL),
    )


def assert_same_trees(actual, expected):
    assert actual.nodes.dtypes == expected.nodes.dtypes
    node_lists = (model.nodes.toArrow().to_pylist() for model in (actual, expected))
    for actual_node, expected_node in zip(*node_lists, strict=True):
        approx_stats = {
            name: pytest.approx(expected_node[name], rel=1e-8)
            for name in ("leaf_value", "gain", "cover")
        }
        assert actual_node == expected_node | approx_stats


@pytest.fixture
def passes(monkeypatch):
    """Force histogram-based training and record the histograms collected by each pass over the data."""
    collected, original_collect = [], RDD.collectAsMap

    def collect_and_record(rdd):
        collected.append(original_collect(rdd))
        return collected[-1]

    monkeypatch.setattr(training, "_MAX_MLLIB_ROWS", 0)
    monkeypatch.setattr(RDD, "collectAsMap", collect_and_record)
    return collected


def test_large_table_uses_histogram_training_and_matches_mllib(spark, monkeypatch):
    train_df = noisy_rows(spark, 150_000)
    params = BoostingParams(n_estimators=3, max_depth=2, learning_rate=0.3)
    with monkeypatch.context() as patch:
        patch.setattr(
            training.GBTClassifier, "fit", lambda *_: pytest.fail("fitted row by row")
        )
        histogram_model = fit(train_df, params, FEATURE_NAMES)
    monkeypatch.setattr(training, "_MAX_MLLIB_ROWS", 150_000)
    assert_same_trees(histogram_model, fit(train_df, params, FEATURE_NAMES))


@pytest.mark.parametrize(
    "settings",
    [
        {"max_bins": 8, "seed": 7},
        {"min_node_weight": 2_000},
        {"min_gain": 0.05},
        {"max_depth": 0},
    ],
    ids=str,
)
def test_histogram_training_matches_mllib_across_hyperparameters(
    spark, monkeypatch, settings
):
    train_df = noisy_rows(spark, 12_000).fillna(0.5)
    params = BoostingParams(n_estimators=2, **settings)
    expected = fit(train_df, params, FEATURE_NAMES)
    monkeypatch.setattr(training, "_MAX_MLLIB_ROWS", 0)
    assert_same_trees(fit(train_df, params, FEATURE_NAMES), expected)


def test_histogram_training_rejects_invalid_params_and_labels_like_mllib(
    spark, monkeypatch
):
    monkeypatch.setattr(training, "_MAX_MLLIB_ROWS", 0)
    train_df = noisy_rows(spark, 100)
    with pytest.raises(IllegalArgumentException, match="stepSize"):
        fit(train_df, BoostingParams(n_estimators=1, learning_rate=2.0), FEATURE_NAMES)
    with pytest.raises(ValueError, match="label"):
        fit(
            train_df.union(train_df.withColumn(LABEL, lit(2))),
            BoostingParams(n_estimators=1),
            FEATURE_NAMES,
        )


def test_partitioning_and_recaching_yield_identical_trees_without_cache_leaks(
    spark, monkeypatch
):
    monkeypatch.setattr(training, "_MAX_MLLIB_ROWS", 0)
    train_df = noisy_rows(spark, 20_000)
    params = BoostingParams(n_estimators=4)
    expected = fit(train_df, params, FEATURE_NAMES).ensemble
    for name, value in {
        "_MIN_TASK_ROWS": 5_000,
        "_TREES_PER_CACHE": 1,
        "_TREES_PER_CHECKPOINT": 2,
    }.items():
        monkeypatch.setattr(f"flybyte.ml.boosting.{name}", value)
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    assert fit(train_df, params, FEATURE_NAMES).ensemble == expected
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids


def test_node_reuse_reduces_passes_and_yields_identical_trees(
    spark, passes, monkeypatch
):
    train_df = noisy_rows(spark, 5_000)
    params = BoostingParams(n_estimators=12, learning_rate=0.005)
    ensemble = fit(train_df, params, FEATURE_NAMES).ensemble
    assert len(passes) <= 2 * 12

    passes.clear()
    monkeypatch.setattr(boosting, "_RECENT_TREES", 0)
    monkeypatch.setattr(boosting, "_MAX_KEPT_COUNTS", 0)
    assert fit(train_df, params, FEATURE_NAMES).ensemble == ensemble
    assert len(passes) == 3 * 12


def test_node_row_counts_are_computed_once_across_trees(spark, passes):
    fit(
        noisy_rows(spark, 1_000),
        BoostingParams(n_estimators=3, max_depth=1),
        FEATURE_NAMES,
    )
    assert [len(histograms[0]) for histograms in passes] == [2, 1, 1]


def test_histogram_model_is_promoted_and_round_trips_through_registry(
    store, registry, monkeypatch
):
    monkeypatch.setattr(training, "_MAX_MLLIB_ROWS", 0)
    store.add_features(features(*population(600)))
    params = BoostingParams(n_estimators=2, learning_rate=0.3)
    result = train_model(store, registry, TODAY, params)
    champion = registry.load_champion()
    assert champion.record.metrics["roc_auc"] > 0.95
    assert champion.ensemble == fit(part(result.sets, "train"), params).ensemble
