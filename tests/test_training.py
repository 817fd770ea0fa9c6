import inspect
import math
from collections import Counter
from dataclasses import replace
from datetime import date

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, pmod, when, xxhash64

from flybyte.errors import MissingClassError
from flybyte.ml import studies
from flybyte.ml.export import build_node_table
from flybyte.ml.nodes import build_ensemble
from flybyte.ml.promotion import PromotionPolicy
from flybyte.ml.scoring import with_scores
from flybyte.ml.splits import SplitFractions, filter_by_cutoff, part, with_split
from flybyte.ml.training import BoostingParams, class_weight, fit
from flybyte.plans.training import backtest_retraining, train_model, tune_model
from flybyte.queries.training import cold_start_lifecycle
from flybyte.schema import LABEL
from tests.brute_force import pairwise_auc
from tests.builders import (
    TODAY,
    day,
    features,
    flat_row,
    only,
    population,
    register,
    table,
    values,
)

FAST_PARAMS = BoostingParams(n_estimators=3, learning_rate=0.3)


@pytest.fixture(scope="module")
def objects():
    return features(*population(600))


def labels(n_negative, n_positive):
    return table([(0,)] * n_negative + [(1,)] * n_positive, f"{LABEL} int")


def test_default_model_has_300_shallow_trees():
    assert BoostingParams() == BoostingParams(
        300, max_depth=3, learning_rate=0.05, seed=42
    )
    assert (
        inspect.signature(cold_start_lifecycle).parameters["params"].default
        == BoostingParams()
    )


def test_fit_upweights_hazardous_rows():
    constant_features_df = features(
        *(flat_row(str(n), is_potentially_hazardous=int(n < 10)) for n in range(100))
    )
    root = only(fit(constant_features_df, BoostingParams(n_estimators=1)).nodes)
    assert root["cover"] == pytest.approx(90 + 3 * 10)
    assert root["leaf_value"] == pytest.approx(2 * (3 * 10 - 90) / (90 + 3 * 10))


def test_trees_are_independent_of_parallelism_and_input_partitioning(
    spark, monkeypatch
):
    x, y = (F.abs(F.hash("id", lit(seed))) / 2**31 for seed in (1, 2))
    df = spark.range(80_000).select(
        col("id").cast("string").alias("asteroid_id"),
        when(col("id") % 9 > 0, x).alias("x"),
        y.alias("y"),
        (x + y > 1.3).cast("int").alias(LABEL),
    )

    def fit_tree_splits(parallelism, partitioned_df):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", parallelism)
        nodes = fit(
            partitioned_df, BoostingParams(n_estimators=2, row_share=0.8), "xy"
        ).nodes
        return values(nodes, "node_id", "feature", "threshold", "missing_node")

    assert fit_tree_splits(2, df.coalesce(1)) == fit_tree_splits(
        16, df.repartition(7).sortWithinPartitions("y")
    )


def test_fit_applies_subsampling_min_node_weight_and_min_gain(objects):
    def fit_nodes(**overrides):
        return fit(objects, replace(FAST_PARAMS, **overrides)).nodes.toPandas()

    baseline = fit_nodes()
    sampled = fit_nodes(row_share=0.5, feature_share=0.06)
    total_weight = baseline.cover.max()
    assert sampled[sampled.node_depth == 0].cover.tolist() == pytest.approx(
        [total_weight / 2] * 3, rel=0.2
    )
    assert set(sampled[sampled.node_depth == 0].feature) - {
        "moid_au",
        "absolute_magnitude_h",
    }
    assert (
        baseline.cover.min()
        < 150
        <= fit_nodes(min_node_weight=150).cover.min()
        < total_weight
    )
    assert (
        set(fit_nodes(min_gain=9.0).feature)
        == set(fit_nodes(min_node_weight=total_weight).feature)
        == {"leaf"}
    )


def test_training_uses_custom_split_fractions(store, registry, objects):
    store.add_features(objects)
    result = train_model(
        store,
        registry,
        TODAY,
        BoostingParams(n_estimators=1),
        shares=SplitFractions(0, 0.5),
    )
    (sizes,) = values(result.summary, "n_train", "n_validation", "n_test")
    assert sizes == pytest.approx((300, 0, 300), rel=0.12)


def test_class_weight_is_square_root_of_imbalance_ratio():
    assert values(class_weight(labels(90, 10))) == [(90, 10, 9.0, 3.0)]


@pytest.mark.parametrize(
    ("sizes", "absent"), [((3, 0), "positive"), ((0, 3), "negative")]
)
def test_class_weight_error_identifies_missing_class(sizes, absent):
    with pytest.raises(MissingClassError, match=absent):
        class_weight(labels(*sizes))


def test_fit_rejects_single_class_input():
    with pytest.raises(MissingClassError):
        fit(features(flat_row()), FAST_PARAMS)


def test_filter_keeps_only_objects_observed_by_cutoff():
    df = table(
        enumerate([day(-1), TODAY, day(1), None]), "n int, first_observation_date date"
    )
    assert values(filter_by_cutoff(df, TODAY), "n") == [0, 1]


def test_split_matches_fractions_and_depends_only_on_id_and_seed():
    ids_df = table(((str(n),) for n in range(5_000)), "asteroid_id string")
    assignments = values(with_split(ids_df))
    sizes = Counter(split_name for _, split_name in assignments)
    assert sizes == pytest.approx(
        {"train": 3_000, "validation": 1_000, "test": 1_000}, abs=100
    )
    assert set(
        values(with_split(ids_df.where("asteroid_id > '3'").repartition(5)))
    ) < set(assignments)
    assert values(with_split(ids_df, seed=7)) != assignments
    with pytest.raises(ValueError, match="shares"):
        SplitFractions(validation=0.5, test=0.5)


def test_exported_trees_match_fitted_model_probabilities(spark, objects):
    feature_names = ["moid_au", "absolute_magnitude_h", "eccentricity"]
    fill_values = [0.01, 26.0, 0.5]

    def assemble_features(df):
        imputed_cols = map(coalesce, feature_names, map(lit, fill_values))
        return df.withColumn("features", array_to_vector(array(*imputed_cols)))

    model = GBTClassifier(labelCol=LABEL, maxIter=4, maxDepth=3).fit(
        assemble_features(objects)
    )
    nodes = build_node_table(spark, model, feature_names, fill_values).to_pylist()
    edge_cases = [
        flat_row(**{node["feature"]: value})
        for node in nodes
        for value in (
            node["threshold"],
            math.nextafter(node["threshold"], -math.inf),
            None,
        )
    ]
    predictions_df = model.transform(
        assemble_features(objects.union(features(*edge_cases)))
    )
    scored_df = with_scores(
        predictions_df, build_ensemble(nodes, feature_names, base_margin=0.0)
    )
    error = F.abs(vector_to_array("probability")[1] - col("hazard_probability"))
    assert scored_df.agg(F.max(error)).first()[0] < 1e-12


def test_training_registers_accurate_model_and_logs_artifacts(store, registry, objects):
    store.add_features(objects)
    result = train_model(store, registry, TODAY, FAST_PARAMS)
    summary = only(result.summary)
    assert summary["n_train"] + summary["n_validation"] + summary["n_test"] == 600
    assert summary["f1"] > 0.9
    assert summary["roc_auc"] > 0.95
    assert (summary["model_version"], summary["champion_f1"], summary["promoted"]) == (
        "1",
        0,
        True,
    )

    champion = registry.load_champion()
    assert (champion.record.training_cutoff, champion.record.metrics["f1"]) == (
        TODAY,
        summary["f1"],
    )
    assert champion.record.params["n_estimators"] == 3
    assert champion.ensemble == fit(part(result.sets, "train"), FAST_PARAMS).ensemble
    assert values(store.runs.read("validation_curve", "1"), "n_trees") == [1, 2, 3]
    assert "moid_au" in values(store.runs.read("feature_importance", "1"), "feature")


@pytest.mark.parametrize(("force", "champion"), [(False, "1"), (True, "2")])
def test_worse_model_is_registered_but_promoted_only_when_forced(
    store, registry, objects, force, champion
):
    store.add_features(objects)
    register(registry, f1=1.0)
    stump_params = BoostingParams(n_estimators=1, max_depth=1)
    train_model(store, registry, TODAY, stump_params, PromotionPolicy(force=force))
    assert [record.version for record in registry.records()] == ["1", "2"]
    assert registry.champion().version == champion


def test_backtest_excludes_future_data_and_tracks_champion_across_runs(
    store, registry, objects
):
    store.add_features(objects)
    run_dates = [date(2025, 6, 1), date(2025, 6, 15), date(2025, 6, 29)]
    best_f1 = None
    runs = values(backtest_retraining(store, registry, run_dates, FAST_PARAMS))
    for run_date, cutoff, n_eligible, f1, champion_f1, promoted in runs:
        assert (run_date - cutoff).days == 7
        assert (
            n_eligible == objects.where(col("close_approach_date") <= run_date).count()
        )
        assert (champion_f1, promoted) == (best_f1, best_f1 is None or f1 >= best_f1)
        best_f1 = f1 if promoted else best_f1
    assert len(registry.records()) == len(runs) == 3
    assert registry.champion().metrics["f1"] == best_f1 > 0.9


def test_cross_validation_scores_every_object_once(objects):
    scored_rows = values(
        studies.cross_validate(objects, 3, FAST_PARAMS),
        "asteroid_id",
        LABEL,
        "hazard_probability",
    )
    assert [row[0] for row in scored_rows] == values(objects, "asteroid_id")
    assert pairwise_auc(row[1:] for row in scored_rows) > 0.95


def test_cross_validation_does_not_leak_held_out_labels(objects):
    random_labels_df = objects.withColumn(
        LABEL, pmod(xxhash64("asteroid_id"), 2).cast("int")
    )
    overfit_params = BoostingParams(n_estimators=1, max_depth=12)
    scored_df = studies.cross_validate(random_labels_df, 2, overfit_params)
    assert pairwise_auc(values(scored_df, LABEL, "hazard_probability")) < 0.58


def test_grid_search_evaluates_only_simplest_best_candidate_on_test_set(objects):
    result = studies.search_parameters(
        objects, (2, 1), (0.3, 0.1), BoostingParams(n_estimators=1)
    )
    tested_df = result.candidates.where("is_best OR test_auc IS NOT NULL")
    assert values(tested_df, "max_depth", "learning_rate") == [(2, 0.1)]
    assert result.winner.params.max_depth == 2
    assert result.test_metrics["roc_auc"] > 0.95


def test_tuning_logs_all_candidates_and_registers_best_model_without_promotion(
    store, registry, objects
):
    store.add_features(objects)
    best = only(
        tune_model(store, registry, TODAY, BoostingParams(n_estimators=1)).where(
            "is_best"
        )
    )
    (record,) = registry.records()
    assert (record.params["max_depth"], record.metrics["roc_auc"]) == (
        best["max_depth"],
        best["test_auc"],
    )
    assert store.runs.read("parameter_search", record.version).count() == 6
    assert registry.champion() is None


def test_ablation_shows_orbital_features_improve_auc(objects):
    aucs = dict(
        values(
            studies.ablate_feature_sets(objects, params=FAST_PARAMS),
            "feature_set",
            "test_auc",
        )
    )
    assert (
        max(aucs["raw"], aucs["raw_derived"])
        < 0.9
        < min(aucs["raw_orbital"], aucs["all"])
    )


def test_feature_elimination_keeps_predictive_features(objects):
    first, second, third = values(
        studies.eliminate_features(objects, step=8, params=FAST_PARAMS)
    )
    assert [fit_row[:2] for fit_row in (first, second, third)] == [
        (0, 18),
        (1, 10),
        (2, 2),
    ]
    assert set(second[2]) == set(first[2][:10])
    assert set(third[2]) == {"moid_au", "absolute_magnitude_h"}
    assert third[3] > 0.95
