"""Tests for learning split directions for missing values, and the provisional scoring that relies on it."""

import random

import pytest
from pyspark.ml.functions import vector_to_array

from flybyte.errors import MissingClassError
from flybyte.ml import training
from flybyte.ml.scoring import with_scores
from flybyte.ml.training import BoostingParams, fit
from flybyte.plans.provisional import get_provisional_registry, score_provisionally
from flybyte.queries.training import provisional_scoring_job
from flybyte.schema import LABEL, PREDICTED, PROBABILITY
from tests.brute_force import pairwise_auc
from tests.builders import (
    NAN,
    features,
    only,
    parsed,
    parsed_row,
    population,
    table,
    values,
)

FAST_PARAMS = BoostingParams(n_estimators=3, learning_rate=0.3)


def make_labelled_df(cases, label_fn):
    rows = [(str(n), x, y, int(label_fn(x, y))) for n, (x, y) in enumerate(cases)]
    return table(rows, f"asteroid_id string, x double, y double, {LABEL} int")


@pytest.fixture(scope="module")
def cases():
    rng = random.Random(5)
    return [
        (rng.choice([None, 1.0, 2.0, 2.0, 3.0]), rng.choice([0.0, 1.0]))
        for _ in range(400)
    ]


@pytest.mark.parametrize(
    ("label", "depth"),
    [
        (lambda x, y: x is None, 1),
        (lambda x, y: x in (None, 1.0), 1),
        (lambda x, y: x in (None, 3.0), 1),
        (lambda x, y: x in (None, 3.0) if y else x == 3.0, 3),
    ],
    ids=["only missingness", "missing is low", "missing is high", "it depends"],
)
def test_nodes_learn_split_direction_for_missing_values(cases, label, depth):
    df = make_labelled_df(cases, label)
    model = fit(df, BoostingParams(n_estimators=1, max_depth=depth), "xy")
    assert with_scores(df, model.ensemble).filter(f"{LABEL} != {PREDICTED}").isEmpty()
    assert set(values(model.nodes, "feature")) <= {"x", "y", "leaf"}


@pytest.mark.parametrize(("least", "side"), [(2, "no_node"), (8, "yes_node")])
def test_missing_values_unseen_in_training_default_to_higher_weight_child(least, side):
    df = make_labelled_df(
        [(n % 10.0, 0.0) for n in range(100)], lambda x, y: x >= least
    )
    root = only(
        fit(df, BoostingParams(n_estimators=1, max_depth=1), "x").nodes.filter(
            "node_depth = 0"
        )
    )
    assert root["missing_node"] == root[side]


def test_exported_tree_scores_match_gbt_model_trained_on_duplicated_features(
    monkeypatch,
):
    captured_scores = []
    original_fit = training.GBTClassifier.fit

    def fit_and_capture_scores(classifier, train_df):
        model = original_fit(classifier, train_df)
        captured_scores.append(
            model.transform(train_df).select(
                vector_to_array("probability")[1].alias("p")
            )
        )
        return model

    monkeypatch.setattr(training.GBTClassifier, "fit", fit_and_capture_scores)
    objects = population(300)
    df = features(*(row | {"moid_au": NAN} for row in objects[:60]), *objects[60:])
    scored_df = with_scores(df, fit(df, FAST_PARAMS).ensemble)
    assert values(scored_df, PROBABILITY) == pytest.approx(
        values(captured_scores[0], "p"), abs=1e-12
    )


def test_predictions_for_incomplete_approaches_are_stored_in_separate_table(
    store, registry
):
    def make_row(seq, n, **overrides):
        return parsed_row(
            seq, f"o{n}", is_potentially_hazardous=int(n % 4 == 0), **overrides
        )

    missing_values = {
        0: {"moid_au": NAN, "eccentricity": None},
        1: {"absolute_magnitude_h": None},
    }
    rows = [make_row(n, n) for n in range(80)] + [
        make_row(100 + n, n, **missing_values.get(n % 4, {})) for n in range(80)
    ]
    invalid_key_rows = [
        parsed_row(200, None, moid_au=None),
        parsed_row(201, "a", "soon", moid_au=None),
    ]
    result = score_provisionally(
        store, parsed(*rows, *rows[-8:], *invalid_key_rows), FAST_PARAMS
    )
    expected = [(100 + n, 2 - n % 4, 1 - n % 4) for n in range(80) if n % 4 < 2]
    assert values(result.verdicts, "ingest_seq", "n_missing", PREDICTED) == expected
    assert set(values(result.verdicts, "split")) == {"train", "validation", "test"}
    assert result.record.metrics["roc_auc"] == 1
    assert not any(
        [store.history.exists(), store.predictions.exists(), registry.records()]
    )

    rerun = score_provisionally(store, parsed(*rows, make_row(300, 0)), FAST_PARAMS)
    assert values(rerun.verdicts, "ingest_seq", "n_missing", PREDICTED) == expected[1:]
    assert [record.version for record in get_provisional_registry(store).records()] == [
        "1",
        "2",
    ]


def test_provisional_scoring_rejects_single_class_input(store):
    with pytest.raises(MissingClassError):
        score_provisionally(store, parsed(parsed_row(1, moid_au=None)), FAST_PARAMS)


def test_auc_on_held_out_incomplete_rows_exceeds_threshold(spark, medium_data):
    predictions_df = provisional_scoring_job(
        spark, medium_data, BoostingParams(n_estimators=10, learning_rate=0.3)
    )
    assert (
        pairwise_auc(
            values(predictions_df.filter("split != 'train'"), "label", PROBABILITY)
        )
        > 0.75
    )
