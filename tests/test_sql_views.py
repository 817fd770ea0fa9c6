"""Tests for the store's Spark catalog integration: bucketed joins, SQL views, and the audit."""

import re

import pytest

from flybyte.dates import DateRange
from flybyte.operators.performance import join_labels
from flybyte.plans.audit import audit_store
from flybyte.plans.views import register_views
from flybyte.queries.performance import label_join
from flybyte.schema import LABEL
from flybyte.store import bucketed_table
from flybyte.store.feature_store import FeatureStore
from tests.builders import (
    TODAY,
    day,
    features,
    flat_row,
    prediction,
    predictions,
    values,
)

VIEW_NAMES = [
    f"asteroid_{name}"
    for name in ("features", "training_dedup", "features_monitoring", "predictions")
]


def test_prediction_label_join_avoids_shuffle(spark, tmp_path, configure, plan):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    store = FeatureStore(spark, str(tmp_path / "the team's store"), n_buckets=4)
    keys = [(f"o{n % 40}", day(-(n // 40))) for n in range(200)]
    store.add_features(features(*(flat_row(*key) for key in keys[:150])))
    store.add_predictions(predictions(*(prediction(*key) for key in keys[20:])))
    snapshot_df = store.labelled_predictions()
    store.add_features(
        features(flat_row(*keys[30], is_potentially_hazardous=0), flat_row(*keys[160]))
    )
    store.add_predictions(predictions(prediction(*keys[31], p=0.1)))

    for date_range in (DateRange(), DateRange(day(-1), TODAY)):
        joined_df = store.labelled_predictions(date_range)
        assert "Exchange" not in plan(joined_df)
        assert values(joined_df) == values(
            join_labels(store.predictions.read(date_range), store.history.read())
        )
    assert values(snapshot_df, LABEL, "hazard_probability") == [(1, 0.9)] * 130
    assert "Exchange" not in plan(label_join(spark, str(tmp_path), store.root.path))


def test_bucketed_join_works_after_catalog_tables_are_dropped(spark, store):
    store.add_features(features(flat_row("a"), flat_row("b")))
    store.add_predictions(predictions(prediction("b")))
    expected = values(store.labelled_predictions())
    for table in spark.sql("SHOW TABLES LIKE '*_files_*'").collect():
        spark.sql(f"DROP TABLE {table.tableName}")
    assert (
        values(FeatureStore(spark, store.root.path).labelled_predictions())
        == expected
        != []
    )
    with pytest.raises(ValueError, match="buckets"):
        FeatureStore(spark, store.root.path, n_buckets=3).add_predictions(
            predictions(prediction())
        )


@pytest.fixture
def scored_store(spark, tmp_path, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    store = FeatureStore(spark, str(tmp_path), n_buckets=2)
    store.history.upsert(features(*(flat_row(f"o{n}") for n in range(60))))
    store.add_predictions(predictions(*(prediction(f"o{n}") for n in range(20))))
    return store


def test_bucket_count_doubles_with_row_count_and_join_avoids_shuffle(
    scored_store, plan, monkeypatch
):
    store = scored_store
    snapshot_df = scored_store.labelled_predictions()
    store.grow_buckets()
    assert store.superseded_paths() == []
    monkeypatch.setattr(bucketed_table, "BUCKET_ROWS", 10)
    store.grow_buckets()
    joined_df = store.labelled_predictions()
    assert "Exchange" not in plan(joined_df)
    assert joined_df.rdd.getNumPartitions() == 8
    assert values(joined_df) == values(snapshot_df)
    assert store.history.read().count() == 60
    with pytest.raises(ValueError, match="buckets"):
        store.rebucket(0)


def test_next_write_completes_interrupted_rebucketing(spark, scored_store, plan):
    expected = values(scored_store.labelled_predictions())
    scored_store.history.rebucket(3)
    store = FeatureStore(spark, scored_store.root.path)
    assert values(store.labelled_predictions()) == expected
    store.add_predictions(predictions(prediction("o7", p=0.1)))
    assert "Exchange" not in plan(store.labelled_predictions())
    assert (
        values(store.labelled_predictions(), "hazard_probability") == [0.1] + [0.9] * 19
    )


def test_write_that_splits_files_also_completes_rebucketing(spark, scored_store, plan):
    scored_store.add_predictions(
        predictions(*(prediction("o30", day(n)) for n in range(-20, 21)))
    )
    scored_store.history.rebucket(3)
    store = FeatureStore(spark, scored_store.root.path)
    for probability in (0.2, 0.1):
        store.add_predictions(predictions(prediction("o30", p=probability)))
        assert (
            values(store.predictions.read(), "hazard_probability")
            == [probability] + [0.9] * 60
        )
    assert "Exchange" not in plan(store.labelled_predictions())
    assert (
        values(store.labelled_predictions(), "hazard_probability") == [0.1] + [0.9] * 20
    )


def test_views_exclude_label_push_down_filters_and_reflect_later_writes(
    spark, store, tmp_path, plan
):
    store.add_features(features(flat_row("a", day(-9))))
    register_views(store)
    assert [LABEL in spark.table(name).columns for name in VIEW_NAMES] == [
        False,
        False,
        True,
        False,
    ]
    recent_df = spark.sql(
        "SELECT moid_au FROM asteroid_features WHERE close_approach_date >= '2025-06-01'"
    )
    (scan,) = re.findall(r"PushedFilters: .*", plan(recent_df))
    assert "GreaterThanOrEqual(close_approach_date,2025-06-01)" in scan
    assert "eccentricity" not in scan

    reopened_store = FeatureStore(spark, store.root.path)
    reopened_store.add_features(features(flat_row("a"), flat_row("b")))
    reopened_store.add_predictions(predictions(prediction("b")))
    FeatureStore(spark, str(tmp_path / "another")).add_predictions(
        predictions(prediction("stranger"))
    )
    ids_per_view = [
        "".join(values(spark.table(name), "asteroid_id")) for name in VIEW_NAMES
    ]
    assert ids_per_view == ["aab", "ab", "aab", "b"]


def test_audit_detects_each_mismatch_type_and_is_read_only(store, tmp_path):
    non_hazardous = {"is_potentially_hazardous": 0}
    earlier_rows = [
        flat_row("a", day(-1), **non_hazardous),
        flat_row("b", day(-1), eccentricity=None),
    ]
    consistent_rows = [
        flat_row("c", dt, eccentricity=None, miss_distance_km=dt.day / 2)
        for dt in (day(-1), TODAY)
    ]
    store.add_features(
        features(*earlier_rows, *consistent_rows, flat_row("a"), flat_row("b"))
    )
    store.add_predictions(
        predictions(prediction("c", day(-1)), prediction("A"), prediction("a", day(5)))
    )
    register_views(store)
    paths_before = set(tmp_path.rglob("*"))
    assert values(audit_store(store)) == [
        (day(-1), 3, 0, 1, 2, 1, 0, 1, 1),
        (TODAY, 3, 3, 1, 3, 3, 1, 0, 0),
        (day(5), 0, 0, 1, 0, 0, 1, 0, 0),
    ]
    assert set(tmp_path.rglob("*")) == paths_before
