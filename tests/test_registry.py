import pytest

from flybyte.errors import MissingModelError
from flybyte.ml.promotion import PromotionPolicy, evaluate_promotion
from flybyte.schema import MODEL_SCHEMA
from flybyte.store.registry import ModelRegistry
from tests.builders import (
    LOW_MOID_HAZARD_STUMP,
    TODAY,
    features,
    flat_row,
    records_to_df,
    register,
    stump,
    values,
)

INVERTED_STUMP = stump(0, "moid_au", 0.05, below=-2.0, above=2.0)
ALWAYS_NEGATIVE_STUMP = stump(0, "moid_au", 0.05, below=-1.0, above=-2.0)


def test_empty_registry_raises_missing_model_error(registry):
    assert registry.champion() is None
    for method in (
        registry.load_champion,
        registry.newest_challenger,
        registry.promote,
    ):
        with pytest.raises(MissingModelError):
            method()


def test_champion_changes_only_on_promotion_and_persists_across_instances(
    spark, registry, tmp_path
):
    first = register(registry, cutoff=TODAY, f1=0.5)
    second = register(registry, INVERTED_STUMP, promote=False)
    reopened_registry = ModelRegistry(spark, str(tmp_path / "store"))
    assert (reopened_registry.champion(), reopened_registry.newest_challenger()) == (
        first,
        second,
    )
    assert reopened_registry.load_champion() is reopened_registry.load_champion()
    registry.promote()
    assert reopened_registry.load_champion().ensemble.trees[0].leaves == (-2.0, 2.0)


def test_versions_increment_numerically_from_existing_registry(spark, tmp_path):
    existing = [{"model_version": "9", "is_champion": True}, {"model_version": "10"}]
    registry = ModelRegistry(
        spark, str(tmp_path), models=lambda: records_to_df(existing, MODEL_SCHEMA)
    )
    assert (registry.champion().version, registry.newest_challenger().version) == (
        "9",
        "10",
    )
    assert register(registry).version == registry.champion().version == "11"


@pytest.mark.parametrize(
    ("policy", "candidate", "champion", "promoted"),
    [
        (PromotionPolicy(), {"f1": 0.0}, None, True),
        (PromotionPolicy(), {"f1": 0.8}, {"f1": 0.8}, True),
        (PromotionPolicy(), {"f1": 0.7}, {"f1": 0.8}, False),
        (PromotionPolicy(), {"f1": 0.1}, {"f1": None}, True),
        (PromotionPolicy("roc_auc"), {"f1": 0.9}, {"f1": 0.1, "roc_auc": 0.5}, False),
        (PromotionPolicy(automatic=False), {"f1": 0.9}, None, False),
        (PromotionPolicy(automatic=False, force=True), {"f1": 0.1}, {"f1": 0.8}, True),
    ],
)
def test_promotion_policy_approval(policy, candidate, champion, promoted):
    assert policy.approves(candidate, champion) is promoted


def test_promotion_policy_rejects_unknown_metric():
    with pytest.raises(ValueError, match="unknown metric"):
        PromotionPolicy("F1")


@pytest.mark.parametrize(
    ("champion", "policy", "expected"),
    [
        ("1", PromotionPolicy(), [(1.0, True), (0.0, False), (0.0, False)]),
        ("1", PromotionPolicy("roc_auc"), [(1.0, True), (0.0, False), (1.0, True)]),
        (None, PromotionPolicy(), [(1.0, True), (0.0, True), (0.0, True)]),
        (
            None,
            PromotionPolicy(automatic=False),
            [(1.0, False), (0.0, False), (0.0, False)],
        ),
    ],
)
def test_evaluate_promotion_scores_all_models_on_same_rows(
    registry, champion, policy, expected
):
    records = [
        register(registry),
        register(registry, INVERTED_STUMP),
        register(registry, ALWAYS_NEGATIVE_STUMP),
    ]
    features_df = features(
        flat_row(), flat_row(moid_au=0.3, is_potentially_hazardous=0)
    )
    evaluation_df = evaluate_promotion(
        features_df, [registry.load(records)], champion, policy
    )
    assert [
        row[1:]
        for row in values(evaluation_df, "model_version", policy.metric, "promote")
    ] == expected
    assert set(values(evaluation_df, f"champion_{policy.metric}")) == {champion and 1.0}


def test_evaluate_promotion_handles_models_loaded_in_batches(registry):
    features_df = features(flat_row())
    assert (
        evaluate_promotion(features_df, registry.load_in_groups(), None).collect() == []
    )
    for nodes in (INVERTED_STUMP, ALWAYS_NEGATIVE_STUMP, LOW_MOID_HAZARD_STUMP):
        register(registry, nodes)
    assert [len(group) for group in registry.load_in_groups(max_nodes=6)] == [2, 1]
    evaluation_df = evaluate_promotion(
        features_df, registry.load_in_groups(max_nodes=6), "3"
    )
    assert values(evaluation_df, "model_version", "promote") == [
        ("1", False),
        ("2", False),
        ("3", True),
    ]
