"""Validate the built-in queries on sample tables against DuckDB results or minimum quality thresholds."""

import inspect
from dataclasses import replace
from importlib import import_module

import pyarrow.compute as pc
import pytest

from flybyte.ml.training import BoostingParams
from flybyte.operators.history import latest_features
from flybyte.queries import (
    monitoring,
    monitoring_sql,
    performance,
    performance_sql,
    reports_sql,
    streams,
    streams_sql,
    training,
)
from flybyte.sources.tables import InputTables
from tests.brute_force import pairwise_auc, two_sample_p_value, get_leaf_values
from tests.builders import only, values
from tests.comparison import assert_matches_sql, assert_same_rows, run_sql

AREAS = (
    "responses",
    "features",
    "training",
    "models",
    "monitoring",
    "performance",
    "reports",
    "streams",
)
FEW_TREES = BoostingParams(n_estimators=8, learning_rate=0.2)


def queries_with_sql():
    for area in AREAS:
        statements = vars(import_module(f"flybyte.queries.{area}_sql"))
        for name, query in inspect.getmembers(
            import_module(f"flybyte.queries.{area}"), inspect.isfunction
        ):
            if name.upper() in statements and not name.startswith("_"):
                yield pytest.param(query, statements[name.upper()], id=name)


@pytest.mark.parametrize(("query", "sql"), list(queries_with_sql()))
def test_query_matches_reference_sql(spark, tiny_data, query, sql):
    assert_matches_sql(query(spark, tiny_data).toArrow(), sql, tiny_data)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (monitoring.feature_drift, monitoring_sql.FEATURE_DRIFT_STATISTICS),
        (monitoring.new_discovery_drift, monitoring_sql.DISCOVERY_DRIFT_STATISTICS),
        (monitoring.drift_backfill, monitoring_sql.MONDAY_DRIFT_STATISTICS),
    ],
    ids=["last week", "discoveries", "Mondays"],
)
def test_drift_statistics_and_p_values(spark, tiny_data, query, sql):
    ks_results = query(spark, tiny_data).toArrow()
    assert ks_results.num_rows
    assert_matches_sql(ks_results.drop_columns(["p_value", "drifted"]), sql, tiny_data)
    for row in ks_results.to_pylist():
        expected = two_sample_p_value(
            row["n_baseline"], row["n_current"], row["ks_stat"]
        )
        assert row["p_value"] == pytest.approx(expected, abs=1e-10)
        assert row["drifted"] == (expected < 0.05)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (monitoring.approx_feature_drift, monitoring_sql.WEEKLY_DRIFT_STATISTICS),
        (streams.stream_drift_monitor, streams_sql.ARRIVAL_DRIFT_STATISTICS),
    ],
    ids=["batch", "stream"],
)
def test_approx_drift_is_within_tolerance(spark, small_data, query, sql):
    assert_matches_sql(
        query(spark, small_data).toArrow(), sql, small_data, tolerance=0.01
    )


def test_approx_roc_auc_is_within_tolerance(spark, small_data):
    columns = ["model_version", "roc_auc"]
    estimated = performance.approx_roc_auc(spark, small_data).toArrow().select(columns)
    exact = run_sql(performance_sql.METRICS_BY_MODEL, small_data).select(columns)
    assert_same_rows(estimated, exact, tolerance=0.002)


def test_approx_distinct_counts_are_within_tolerance(spark, small_data):
    estimated = (
        monitoring.approx_distinct_objects(spark, small_data)
        .toArrow()
        .sort_by("week_start")
    )
    exact = run_sql(monitoring_sql.WEEKLY_OBJECT_COUNTS, small_data).sort_by(
        "week_start"
    )
    assert_same_rows(estimated.select([0, 1]), exact.select([0, 1]))
    for name in exact.column_names[2:]:
        assert estimated[name].to_pylist() == pytest.approx(
            exact[name].to_pylist(), rel=0.03
        )


def test_approx_quantiles_are_within_tolerance(spark, small_data):
    feature_values = run_sql(monitoring_sql.FEATURE_VALUES, small_data)
    quantiles = values(monitoring.approx_feature_quantiles(spark, small_data))
    assert len(quantiles) == 18 * 7
    for feature, percentile, n_values, value in quantiles:
        sample = feature_values.filter(pc.field("feature") == feature)[
            "value"
        ].to_numpy()
        assert n_values == len(sample)
        tolerance = abs(value) * 1e-12
        assert 100 * (sample < value - tolerance).mean() <= percentile + 0.1
        assert 100 * (sample <= value + tolerance).mean() >= percentile - 0.1


def test_monitoring_record_matches_individual_checks(spark, tiny_data):
    def fetch_rows(sql):
        return [tuple(row.values()) for row in run_sql(sql, tiny_data).to_pylist()]

    ks_results = fetch_rows(monitoring_sql.FEATURE_DRIFT_STATISTICS)
    n_drifted = sum(
        two_sample_p_value(*ks_result[1:]) < 0.05 for ks_result in ks_results
    )
    drift_share = n_drifted / len(ks_results)
    (record,) = values(monitoring.monitoring_job(spark, tiny_data))
    assert record[2:] == pytest.approx(
        (
            *fetch_rows(monitoring_sql.DATA_QUALITY)[0],
            *(n_drifted, drift_share, drift_share >= 0.5),
            *fetch_rows(reports_sql.PREDICTION_PROFILE)[0],
            *fetch_rows(performance_sql.LAGGED_PERFORMANCE)[0],
            drift_share >= 0.5,
        )
    )


def test_trained_model_meets_auc_threshold_on_test_split(spark, small_data):
    scored_df = training.boosted_trees_train(spark, small_data, params=FEW_TREES)
    assert (
        pairwise_auc(
            values(scored_df.filter("split = 'test'"), "label", "hazard_probability")
        )
        > 0.9
    )


def test_exported_trees_meet_auc_threshold_without_training_library(spark, small_data):
    params = replace(training.EXPORT_PARAMS, n_estimators=6)
    trees = training.train_and_export_model(spark, small_data, params=params).collect()
    nodes = [
        node.asDict() | {"tree_index": tree.tree_index}
        for tree in trees
        for node in tree.nodes
    ]
    assert sorted(tree.tree_index for tree in trees) == list(range(6))
    assert trees[0].n_train / trees[0].n_eligible == pytest.approx(0.7, abs=0.04)
    assert min(node["cover"] for node in nodes) >= 5
    rows = latest_features(InputTables(spark, small_data).history).limit(500).collect()
    assert (
        pairwise_auc(
            (row[-1], sum(get_leaf_values(nodes, row.asDict()))) for row in rows
        )
        > 0.95
    )


def test_retrained_champion_meets_auc_threshold_on_new_discoveries(spark, small_data):
    scored_df = training.retrain_and_score_new(spark, small_data, params=FEW_TREES)
    history_df = InputTables(spark, small_data).history.filter(
        "first_observation_date > '2025-06-22'"
    )
    labelled_df = history_df.join(
        scored_df, ["asteroid_id", "close_approach_date"], "full"
    )
    assert (
        pairwise_auc(
            values(labelled_df, "is_potentially_hazardous", "hazard_probability")
        )
        > 0.85
    )
    assert only(scored_df.select("source").distinct()) == {"source": "model_prediction"}


def test_cold_start_scores_all_stored_approaches(spark, small_data):
    stages_df = training.cold_start_lifecycle(spark, small_data, params=FEW_TREES)
    metrics = {(stage, metric): value for stage, metric, value in values(stages_df)}
    assert metrics["training", "promoted"] == 1
    assert metrics["training", "roc_auc"] > 0.85
    assert (
        metrics["report", "total"]
        == metrics["scoring", "total"]
        > metrics["ingest", "n_rows"]
        > 0
    )
    assert metrics["monitoring", "dq_rows"] > 0
