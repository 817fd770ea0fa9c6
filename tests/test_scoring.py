import itertools
import math
import random
from types import SimpleNamespace

import pytest

from flybyte.errors import InvalidDateError, MissingModelError
from flybyte.ml.evaluation import permutation_importance, validation_curve
from flybyte.ml.nodes import build_ensemble, collect_nodes, feature_importance
from flybyte.ml.scoring import explain, with_scores
from flybyte.plans.lifecycle import ingest_and_score_day
from flybyte.plans.scoring import (
    roll_back,
    score_day,
    score_unscored_approaches,
    score_range,
)
from flybyte.schema import MODEL_FEATURES, NODE_SCHEMA, SOURCE_KNOWN, SOURCE_NEW
from flybyte.store.registry import Model
from tests.brute_force import pairwise_auc, shapley_values, get_leaf_values
from tests.builders import (
    NAN,
    TODAY,
    day,
    features,
    feed,
    feed_response,
    flat_row,
    records_to_df,
    leaf,
    lookup_response,
    lookups,
    neo,
    population,
    prediction,
    predictions,
    register,
    stump,
    table,
    values,
)

GRID = [0.0, 1.0, 2.0, 3.0]


@pytest.fixture(scope="module")
def forest():
    """Build random trees with 1 to over 256 leaves. Some splits route missing values to a third child."""
    rng = random.Random(9)
    node_ids = itertools.count()
    nodes = []

    def build_subtree(tree_index, depth, max_depth):
        node = leaf(tree_index, next(node_ids), rng.randrange(-64, 64) / 64, depth)
        nodes.append(node)
        if depth < max_depth:
            children = [
                build_subtree(tree_index, depth + 1, max_depth)
                for _ in range(rng.choice([2] * 9 + [3]))
            ]
            node |= {"feature": rng.choice("xy"), "threshold": rng.choice(GRID)}
            node |= {"yes_node": children[0], "no_node": children[1]}
            node["missing_node"] = rng.choice(children[2:] or children)
        return node["node_id"]

    for tree_index, max_depth in enumerate([0, 1, 3, 3, 4, 9]):
        build_subtree(tree_index, 0, max_depth)
    rng.shuffle(nodes)
    return nodes


@pytest.fixture(scope="module")
def points():
    rng = random.Random(10)
    pairs = itertools.product([*GRID, 1.5, None, NAN, math.inf], repeat=2)
    return [(n, x, y, rng.randrange(2)) for n, (x, y) in enumerate(pairs)]


def point_table(points):
    return table(points, "n int, x double, y double, is_potentially_hazardous int")


def test_scores_match_reference_tree_traversal(forest, points):
    scored_df = with_scores(
        point_table(points), build_ensemble(forest, "xy", base_margin=-0.25)
    )
    margins = [
        sum(get_leaf_values(forest, {"x": x, "y": y})) - 0.25 for _, x, y, _ in points
    ]
    assert values(scored_df, "n", "hazard_probability", "predicted_hazardous") == [
        (n, pytest.approx(1 / (1 + math.exp(-margin))), int(margin > 0))
        for n, margin in enumerate(margins)
    ]


def test_explanations_match_brute_force_shapley_values(forest):
    rng, feature_names = random.Random(13), "uvwxyz"
    feature_choices = {"x": "vwx", "y": "yz", "leaf": ["leaf"]}
    nodes = [
        node
        | {
            "cover": rng.choice([0.0, 1.0, 2.5]),
            "feature": rng.choice(feature_choices[node["feature"]]),
        }
        for node in forest
    ]
    points = [
        dict(
            zip(
                feature_names,
                rng.choices([*GRID, None], k=len(feature_names)),
                strict=True,
            )
        )
        for _ in range(8)
    ]
    df = table(
        ((n, TODAY, *point.values()) for n, point in enumerate(points)),
        f"asteroid_id int, close_approach_date date, {', '.join(f'{name} double' for name in feature_names)}",
    )
    model = Model(
        SimpleNamespace(version="1"),
        build_ensemble(nodes, feature_names, base_margin=0.5),
    )
    for point, (_, _, _, margin, base_value, *contributions) in zip(
        points, values(explain(df, model)), strict=True
    ):
        assert contributions == pytest.approx(shapley_values(nodes, point), abs=1e-12)
        assert (
            margin
            == pytest.approx(0.5 + sum(get_leaf_values(nodes, point)))
            == base_value + sum(contributions)
        )


def test_probability_at_threshold_is_not_hazardous():
    zero_margin_ensemble = build_ensemble(
        [leaf(0, 0, 0.5, depth=0)], MODEL_FEATURES, base_margin=-0.5
    )
    scored_df = with_scores(features(flat_row()), zero_margin_ensemble)
    assert values(scored_df, "hazard_probability", "predicted_hazardous") == [(0.5, 0)]


def test_scoring_rejects_missing_feature_column(forest, points):
    with pytest.raises(ValueError, match="lacks the model features y"):
        with_scores(point_table(points).drop("y"), build_ensemble(forest, "xy", 0.0))


def test_collect_nodes_rejects_oversized_model(forest):
    with pytest.raises(ValueError, match="more than 100 tree nodes"):
        collect_nodes(records_to_df(forest, NODE_SCHEMA), max_nodes=100)


@pytest.mark.usefixtures("many_partitions")
def test_validation_curve_matches_auc_at_each_boosting_round(forest, points):
    samples = [
        (label, get_leaf_values(forest, {"x": x, "y": y})) for _, x, y, label in points
    ]
    curve_df = validation_curve(point_table(points), build_ensemble(forest, "xy", 0.0))
    assert values(curve_df) == [
        (
            n,
            len(points),
            pytest.approx(
                pairwise_auc((label, sum(leaves[:n])) for label, leaves in samples)
            ),
        )
        for n in range(1, 7)
    ]


def test_permutation_reduces_auc_only_for_used_features():
    rows = population(2_500)
    nodes = stump(0, "moid_au", 0.05, 1.0, 0.0) + stump(
        1, "absolute_magnitude_h", 22, 1.0, 0.0
    )
    importance_df = permutation_importance(
        features(*rows), build_ensemble(nodes, MODEL_FEATURES, 0.0)
    )
    importances = {
        row.feature: (row.is_used, row.baseline_auc, row.auc_drop)
        for row in importance_df.collect()
    }

    for name in ("moid_au", "absolute_magnitude_h"):
        shuffled_rows = random.Random(11).sample(rows, len(rows))
        permuted_rows = [
            row | {name: source[name]}
            for row, source in zip(rows, shuffled_rows, strict=True)
        ]
        permuted_auc = pairwise_auc(
            (row["is_potentially_hazardous"], sum(get_leaf_values(nodes, row)))
            for row in permuted_rows
        )
        assert importances.pop(name) == (
            True,
            1.0,
            pytest.approx(1 - permuted_auc, abs=0.03),
        )
    assert list(importances.values()) == [(False, 1.0, 0.0)] * 16


def test_feature_importance_includes_only_split_features():
    nodes = [
        node
        for tree_index, name in enumerate("xyx")
        for node in stump(tree_index, name, 0.0, 1.0, 2.0)
    ]
    importance_df = feature_importance(records_to_df(nodes, NODE_SCHEMA))
    assert values(importance_df) == [
        ("x", 2, 2.0, 4.0, 1.0, 4 / 6),
        ("y", 1, 2.0, 2.0, 1.0, 2 / 6),
    ]


def test_score_range_is_inclusive_and_preserves_other_predictions(store, registry):
    register(registry, cutoff=day(-8))
    new_row = flat_row("new", day(-1), first_observation_date=day(-7))
    store.add_features(
        features(
            new_row, flat_row("far", TODAY, moid_au=0.3), flat_row("later", day(1))
        )
    )
    stale_rows = [
        prediction(name, TODAY, model_version="0")
        for name in ("far", "without features")
    ]
    store.add_predictions(predictions(*stale_rows))

    for _ in range(2):
        result = score_range(store, registry, "2025-06-29", "2025-06-30")
        assert (result.total, result.n_new, result.n_known, result.n_hazardous) == (
            2,
            1,
            1,
            1,
        )
        columns = "asteroid_id", "predicted_hazardous", "model_version", "source"
        assert values(store.predictions.read(), *columns) == [
            ("far", 0, "1", SOURCE_KNOWN),
            ("new", 1, "1", SOURCE_NEW),
            ("without features", 1, "0", SOURCE_KNOWN),
        ]


@pytest.mark.parametrize(
    ("start", "end"), [(None, TODAY), (TODAY, None), ("30.6.2025", TODAY)]
)
def test_score_range_rejects_missing_or_invalid_dates(store, registry, start, end):
    with pytest.raises(InvalidDateError):
        score_range(store, registry, start, end)


def test_empty_day_requires_no_champion_and_skips_write(store, registry):
    without_model = score_day(store, registry, TODAY)
    register(registry)
    with_model = score_day(store, registry, TODAY)
    assert without_model.total == with_model.total == 0
    assert without_model.scored.dtypes == with_model.scored.dtypes
    assert not store.predictions.exists()


def test_empty_day_skips_model_loading(store, registry, monkeypatch):
    register(registry)
    monkeypatch.setattr(registry, "load", lambda _: pytest.fail("a model was loaded"))
    assert score_day(store, registry, TODAY).total == 0


def test_explicit_model_version_overrides_champion_for_scoring(store, registry):
    register(registry)
    register(registry, stump(0, "moid_au", 0.05, -2.0, 2.0), promote=False)
    store.add_features(features(flat_row()))
    score_day(store, registry, TODAY, version="2")
    assert values(store.predictions.read(), "model_version", "predicted_hazardous") == [
        ("2", 0)
    ]
    assert registry.champion().version == "1"


def test_rollback_rescores_only_predictions_from_newer_registered_models(
    store, registry
):
    for _ in range(3):
        register(registry)
    model_versions = {
        "earlier": "1",
        "later": "3",
        "stranded": "3",
        "unregistered": "9",
    }
    store.add_features(
        features(*(flat_row(name) for name in model_versions if name != "stranded"))
    )
    existing_rows = (
        prediction(name, p=0.1, model_version=version)
        for name, version in model_versions.items()
    )
    store.add_predictions(predictions(*existing_rows))
    with pytest.raises(MissingModelError):
        roll_back(store, registry, "02")
    assert registry.champion().version == "3"

    first = roll_back(store, registry, "2")
    second = roll_back(store, registry, "2")
    assert (
        first.n_rescored,
        first.n_stranded,
        first.n_overturned,
        second.n_rescored,
    ) == (1, 1, 1, 0)
    assert (registry.champion().version, len(registry.records())) == ("2", 3)
    assert values(
        store.predictions.read(), "asteroid_id", "model_version", "predicted_hazardous"
    ) == [
        ("earlier", "1", 0),
        ("later", "2", 1),
        ("stranded", "3", 0),
        ("unregistered", "9", 0),
    ]


def test_score_unscored_approaches_is_idempotent(store, registry):
    register(registry)
    store.add_features(features(flat_row("scored"), flat_row("missed")))
    store.add_predictions(predictions(prediction("scored", model_version="0")))
    first = score_unscored_approaches(store, registry)
    assert score_unscored_approaches(store, registry).total == 0
    assert values(first.scored, "asteroid_id") == ["missed"]
    assert values(store.predictions.read(), "model_version") == ["0", "1"]


def test_daily_run_can_be_retried_after_failing_before_scoring(store, registry):
    inputs = feed(feed_response(1, neo("a"))), lookups(lookup_response(2, neo("a")))
    with pytest.raises(MissingModelError):
        ingest_and_score_day(store, registry, *inputs, TODAY)
    register(registry)
    ingest_and_score_day(store, registry, *inputs, TODAY)
    assert store.history.read().count() == store.latest.read().count() == 1
    assert values(store.predictions.read(), "asteroid_id", "predicted_hazardous") == [
        ("a", 1)
    ]
