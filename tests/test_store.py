import random
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error

from flybyte.dates import DateRange
from flybyte.operators.keyed import MAX_BROADCAST_BYTES
from flybyte.plans.views import create_views
from flybyte.schema import BOOLEAN, DATE, INT, LABEL, STRING, struct_type
from flybyte.sources.files import Location, NumberedFiles
from flybyte.store import daily_table, layered_table
from flybyte.store.bucketed_table import BucketedTable
from flybyte.store.daily_table import DailyTable
from flybyte.store.feature_store import INFERENCE_VIEW, MONITORING_VIEW, FeatureStore
from flybyte.store.keyed_table import Batch, TableSpec, superseded_paths
from flybyte.store.layered_table import LayeredTable
from tests.builders import (
    TODAY,
    day,
    features,
    flat_row,
    prediction,
    predictions,
    table,
    values,
)

TABLE_SCHEMA = struct_type(id=STRING, d=DATE, n=INT)
BY_DAY_SPEC = TableSpec("by_day", 1, TABLE_SCHEMA, key=("id", "d"), event_time="d")
BY_ID_SPEC = TableSpec(
    "by_id", 1, TABLE_SCHEMA, key=("id",), event_time="d", precedence=("d",)
)
MAY, JUNE = date(2025, 5, 31), date(2025, 6, 1)


@pytest.fixture
def open_table(spark, tmp_path):
    def _open_table(spec=BY_DAY_SPEC, kind=None, **options):
        kind = kind or (DailyTable if spec.is_keyed_by_time else LayeredTable)
        return kind(Location(spark, str(tmp_path)), spec, **options)

    return _open_table


def rows(*records):
    return table(records, TABLE_SCHEMA)


def make_large_day_rows(event_date: date) -> list[tuple]:
    return [(str(n), event_date, n) for n in range(1_000)]


def make_update_rows(event_date: date, value: int) -> list[tuple]:
    return [(str(n), event_date, value) for n in range(100)]


def make_month_rows() -> list[tuple]:
    return [
        row for days_ago in range(30) for row in make_update_rows(day(-days_ago), 0)
    ]


def files(folder: Path) -> set[Path]:
    return set(folder.rglob("*.parquet"))


@pytest.mark.parametrize("broadcast_limit", [0, MAX_BROADCAST_BYTES])
@pytest.mark.parametrize(
    ("spec", "kind"),
    [(BY_DAY_SPEC, DailyTable), (BY_DAY_SPEC, BucketedTable), (BY_ID_SPEC, None)],
)
def test_upserts_match_reference_dict(open_table, spec, kind, broadcast_limit):
    rng = random.Random(3)
    initial_row = ("kept", day(-400), 0)
    target = open_table(
        spec, kind, initial=lambda _: rows(initial_row), broadcast_limit=broadcast_limit
    )
    expected = {"first": initial_row}
    for value in (1, None, 3):
        batch = {
            (rng.choice("abcdefg"), day(-20 * rng.randrange(4)), value)
            for _ in range(9)
        }
        assert target.upsert(rows(*batch)) == len(batch)
        for row in batch:
            key = row[: len(spec.key)]
            if key not in expected or row[1] >= expected[key][1]:
                expected[key] = row
    assert values(target.read()) == values(rows(*expected.values()))


@pytest.mark.parametrize("kind", [DailyTable, BucketedTable])
def test_repeated_update_rewrites_only_affected_day(spark, open_table, tmp_path, kind):
    target = open_table(kind=kind)
    root = Location(spark, str(tmp_path))
    target.upsert(rows(*make_month_rows()))
    target.upsert(rows(*make_update_rows(day(-10), 1)))
    superseded_by_split = set(superseded_paths(root))
    target.upsert(rows(*make_update_rows(day(-10), 2)))
    assert (
        values(
            spark.read.parquet(*set(superseded_paths(root)) - superseded_by_split), "d"
        )
        == [day(-10)] * 100
    )
    expected = sorted(
        row for row in make_month_rows() if row[1] != day(-10)
    ) + make_update_rows(day(-10), 2)
    assert values(target.read()) == values(target.read_for_join()) == sorted(expected)


@pytest.mark.parametrize("kind", [DailyTable, BucketedTable])
def test_file_split_is_atomic_and_shuffles_only_batch_date_range(
    open_table, monkeypatch, plan, kind
):
    target, plans = open_table(kind=kind), []
    target.upsert(rows(*make_month_rows()))
    batch = [*make_update_rows(day(-12), 1), *make_update_rows(day(-10), 1)]
    original_save = target._save

    def fail_on_third_save(df, path):
        plans.append(plan(df))
        if len(plans) == 3:
            raise OSError("disk full")
        original_save(df, path)

    monkeypatch.setattr(target, "_save", fail_on_third_save)
    with pytest.raises(OSError, match="disk full"):
        target.upsert(rows(*batch))
    assert ["Exchange" in query_plan for query_plan in plans] == [True, False, False]
    assert (
        f"GreaterThanOrEqual(d,{day(-12)}), LessThanOrEqual(d,{day(-10)})" in plans[0]
    )
    assert values(target.read()) == sorted(make_month_rows())
    target.upsert(rows(*batch))
    assert values(target.read()) == sorted(
        {row[:2]: row for row in [*make_month_rows(), *batch]}.values()
    )


def test_replacing_last_day_writes_it_to_separate_files(spark, open_table):
    target = open_table()
    target.upsert(rows(*make_month_rows()))
    target.replace_around(Batch.of(rows(), BY_DAY_SPEC), rows(("only", TODAY, 1)))
    assert values(
        spark.read.parquet(*target.read(DateRange(TODAY)).inputFiles()), "id"
    ) == ["only"]
    earlier_rows = [row for row in make_month_rows() if row[1] < TODAY]
    assert values(target.read()) == sorted([*earlier_rows, ("only", TODAY, 1)])


@pytest.mark.parametrize("n_objects", [20, 1_000])
def test_small_batch_rewrites_one_history_file_and_only_appends_to_latest(
    spark, tmp_path, n_objects
):
    store = FeatureStore(spark, str(tmp_path), n_buckets=8)
    initial_rows = (
        flat_row(f"o{n}", day(-days_ago))
        for n in range(n_objects)
        for days_ago in range(3)
    )
    store.add_features(features(*initial_rows))
    files_before = files(tmp_path)
    snapshot_df = store.history.read()
    store.add_features(features(flat_row("o1", name="revised"), flat_row("new")))

    def read_new_files(target):
        new_paths = (
            path
            for path in files(tmp_path) - files_before
            if f"{target.spec.name}_v" in str(path)
        )
        return spark.read.parquet(*map(str, new_paths))

    assert files_before < files(tmp_path)
    (superseded_path,) = store.superseded_paths()
    assert (
        read_new_files(store.history).count()
        == spark.read.parquet(superseded_path).count() + 1
        < n_objects
    )
    assert values(read_new_files(store.latest), "asteroid_id") == ["new", "o1"]
    assert values(store.history.read(), "name") == ["Pebble"] * (3 * n_objects) + [
        "revised"
    ]
    assert values(store.latest.read(), "name") == ["Pebble"] * n_objects + ["revised"]
    assert snapshot_df.count() == 3 * n_objects


@pytest.mark.parametrize("broadcast_limit", [0, MAX_BROADCAST_BYTES])
@pytest.mark.parametrize("kind", [DailyTable, BucketedTable])
def test_update_rewrites_one_file_and_insert_rewrites_none(
    spark, open_table, configure, tmp_path, kind, broadcast_limit
):
    configure({"spark.sql.files.maxRecordsPerFile": "50"})
    target = open_table(kind=kind, broadcast_limit=broadcast_limit)
    root = Location(spark, str(tmp_path))
    target.upsert(rows(*make_large_day_rows(JUNE)))
    files_before = files(tmp_path)
    assert len(files_before) >= 20
    target.upsert(rows(("new", JUNE, -1)))
    assert superseded_paths(root) == []
    target.upsert(rows(("7", JUNE, -7)))
    assert len(superseded_paths(root)) == 1
    assert (
        spark.read.parquet(*map(str, files(tmp_path) - files_before)).count() <= 1 + 50
    )
    assert values(target.read(), "n") == [-7, -1, *range(7), *range(8, 1_000)]


def test_small_upsert_reads_only_matching_buckets(spark, open_table, tmp_path):
    target = open_table(kind=BucketedTable, n_buckets=8)
    target.upsert(rows(*make_large_day_rows(JUNE)))
    (bucket_file,) = values(
        spark.read.parquet(*map(str, files(tmp_path))).filter("id = '7'"),
        "_metadata.file_name",
    )
    other_files = {
        path: path.read_bytes() for path in files(tmp_path) if path.name != bucket_file
    }
    assert len(other_files) == 7
    # Deliberately corrupt the other buckets' files so that any attempt to read them fails.
    for path in other_files:
        path.write_bytes(b"unreadable")
    target.upsert(rows(("7", JUNE, -7)))
    for path, content in other_files.items():
        path.write_bytes(content)
    assert values(target.read(), "n") == [-7, *range(7), *range(8, 1_000)]


def test_replacing_day_preserves_other_days_in_same_file(spark, open_table, tmp_path):
    target = open_table()
    target.upsert(rows(("a", MAY, 1), ("a", JUNE, 1)))
    (shared_file,) = map(str, files(tmp_path))
    may_batch = Batch.of(rows(("b", MAY, None)), BY_DAY_SPEC)
    assert values(target.read_around(may_batch)) == [("a", MAY, 1)]
    target.replace_around(may_batch, rows())
    assert superseded_paths(Location(spark, str(tmp_path))) == [shared_file]
    assert values(target.read()) == [("a", JUNE, 1)]


def test_file_count_stays_bounded_after_many_small_inserts(open_table, monkeypatch):
    monkeypatch.setattr(daily_table, "MAX_SMALL_WRITES", 4)
    target = open_table()
    target.upsert(rows(*make_large_day_rows(JUNE)))
    (largest_file,) = target.read().inputFiles()
    for n in range(1_000, 1_007):
        target.upsert(rows((str(n), JUNE, n)))
    assert largest_file in target.read().inputFiles()
    assert len(target.read().inputFiles()) <= 4
    assert values(target.read(), "n") == list(range(1_007))


def test_batch_is_staged_and_counted_in_one_job(open_table, count_jobs):
    staged, target = [], open_table(BY_ID_SPEC)
    input_df = rows(("a", MAY, 1), ("a", JUNE, 2), ("b", JUNE, 3))
    assert (
        count_jobs(
            lambda: staged.append(
                Batch.of(input_df, BY_DAY_SPEC, F.sum("n").alias("total"))
            )
        )
        == 1
    )
    (batch,) = staged
    assert (batch.n_rows, batch.report) == (3, {"total": 6})
    assert batch.days == list(DateRange(MAY, JUNE).day_numbers())
    assert target.upsert(batch) == 3
    # One job shuffles the new layer by key, and one writes it.
    assert count_jobs(lambda: target.upsert(batch)) == 2


def test_base_is_not_shuffled_when_layers_exceed_broadcast_limit(
    spark, open_table, configure
):
    def count_shuffled_rows(node):
        node_rows = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_rows + sum(
            count_shuffled_rows(node.children().apply(i))
            for i in range(node.children().size())
        )

    def make_batch(ids_df, event_date):
        return ids_df.select(
            col("id").cast("string"), lit(event_date).alias("d"), lit(0).alias("n")
        )

    configure({"spark.sql.adaptive.enabled": "false"})
    target = open_table(BY_ID_SPEC, broadcast_limit=0)
    target.upsert(make_batch(spark.range(20_000), JUNE))
    target.upsert(make_batch(spark.range(-50, 50), MAY))
    target.upsert(make_batch(spark.range(25, 125), TODAY))
    merged_df = target.read()
    assert sorted(merged_df.collect()) == values(open_table(BY_ID_SPEC).read())
    assert 0 < count_shuffled_rows(merged_df._jdf.queryExecution().executedPlan()) < 500


def test_tombstone_hides_row_until_compaction_removes_it(spark, open_table):
    schema = struct_type(id=STRING, gone=BOOLEAN)
    target = open_table(TableSpec("queue", 1, schema, key=("id",), tombstone="gone"))
    target.upsert(table([("a", False), ("b", None)], schema))
    target.upsert(table([("a", True)], schema))
    assert values(target.read(), "id") == ["b"]
    target.compact()
    assert values(spark.read.parquet(*target.read().inputFiles()), "id") == ["b"]


def test_layer_merging_and_compaction_preserve_rows(open_table, monkeypatch):
    monkeypatch.setattr(layered_table, "MAX_LAYERS", 4)
    target = open_table(BY_ID_SPEC)
    target.upsert(rows(("base", JUNE, 0), ("a", JUNE, 0)))
    base_files = set(target.read().inputFiles())
    for i in range(1, 7):
        target.upsert(rows(("base", MAY, i), ("a", JUNE, i), ("b", day(-i), i)))
    expected = [("a", JUNE, 6), ("b", day(-1), 1), ("base", JUNE, 0)]
    assert base_files < set(target.read().inputFiles())
    assert values(target.read()) == expected
    assert [target.compact(), target.compact()] == [4, 0]
    assert values(target.read()) == expected


def test_compaction_merges_small_files_for_same_day(open_table, configure):
    target = open_table()
    configure(
        {
            "spark.sql.files.maxRecordsPerFile": "1",
            "spark.sql.files.minPartitionNum": "1",
        }
    )
    target.upsert(rows(*((str(n), JUNE, n) for n in range(20))))
    assert len(target.read().inputFiles()) == 20
    configure({"spark.sql.files.maxRecordsPerFile": "0"})
    target.upsert(rows(("new", JUNE, 20)))
    assert [target.compact(), target.compact()] == [21, 0]
    assert len(target.read().inputFiles()) == 1
    assert values(target.read(), "n") == list(range(21))


def test_range_read_prunes_files_outside_date_range(spark, open_table, configure):
    configure({"spark.sql.files.maxRecordsPerFile": "250"})
    target = open_table()
    target.upsert(
        rows(("a", day(-400), 1), *make_large_day_rows(MAY), *make_large_day_rows(JUNE))
    )
    scanned_df = spark.read.parquet(*target.read(DateRange(JUNE)).inputFiles())
    assert values(scanned_df, "d") == [MAY] + [JUNE] * 1_000
    assert target.read(DateRange(day(400))).isEmpty()


def test_conflicting_concurrent_write_fails(spark, tmp_path):
    commit_log = NumberedFiles(Location(spark, str(tmp_path)))
    last_entry = commit_log.last_entry()
    commit_log.add_entry({"by": "the faster writer"}, after=last_entry)
    with pytest.raises(FileExistsError):
        commit_log.add_entry({"by": "the slower writer"}, after=last_entry)


def test_empty_batch_is_skipped_and_logged(open_table, tmp_path, caplog):
    target = open_table()
    assert target.upsert(rows()) == 0
    assert "nothing written" in caplog.text
    assert not any(tmp_path.iterdir())
    assert target.read().schema == TABLE_SCHEMA


def test_failed_write_raises_and_leaves_table_unchanged(spark, open_table):
    target = open_table()
    target.upsert(rows(("a", JUNE, 1)))
    failing_df = spark.range(1).select(
        lit("a").alias("id"),
        lit(JUNE).alias("d"),
        raise_error("disk full").cast("int").alias("n"),
    )
    with pytest.raises(Exception, match="disk full"):
        target.upsert(failing_df)
    assert values(target.read()) == [("a", JUNE, 1)]


def test_upsert_rejects_null_keys(open_table):
    with pytest.raises(ValueError, match="null in its key"):
        open_table().upsert(rows(("a", None, 1)))


def test_table_can_be_reopened_and_versions_are_isolated(open_table):
    open_table().upsert(rows(("a", MAY, 1), ("a", JUNE, 1)))
    reopened_table = open_table()
    reopened_table.upsert(rows(("a", MAY, 2)))
    assert values(reopened_table.read()) == [("a", MAY, 2), ("a", JUNE, 1)]
    assert open_table(replace(BY_DAY_SPEC, version=2)).read().isEmpty()


def test_range_read_bounds_are_inclusive(open_table):
    target = open_table()
    target.upsert(rows(*(("a", day(n), n) for n in range(-2, 4))))
    assert values(target.read(DateRange(day(-1), day(2))), "n") == [-1, 0, 1, 2]
    assert values(target.read(DateRange(last=day(-2))), "n") == [-2]


def test_late_arriving_older_approach_does_not_overwrite_latest(store):
    store.add_features(features(flat_row("a", TODAY), flat_row("b", TODAY)))
    store.add_features(
        features(flat_row("a", day(-90), name="old"), flat_row("b", TODAY, name="new"))
    )
    assert values(store.latest.read(), "asteroid_id", "name") == [
        ("a", "Pebble"),
        ("b", "new"),
    ]
    assert store.history.read().count() == 3


def test_external_history_serves_latest_rows_without_copying(spark, tmp_path):
    approaches = [
        ("moved on", -5),
        ("moved on", 9),
        ("inside", -50),
        ("inside", -5),
        ("long gone", -50),
    ]
    history_df = features(
        *(flat_row(asteroid_id, day(n)) for asteroid_id, n in approaches)
    )
    store = FeatureStore(spark, str(tmp_path), history=lambda: history_df)
    assert values(store.latest.read(DateRange(day(-7), TODAY)), "asteroid_id") == [
        "inside"
    ]
    assert not any(tmp_path.iterdir())


def test_rescoring_overwrites_prediction_and_missing_columns_are_null(store):
    store.add_predictions(predictions(prediction(model_version="1")))
    store.add_predictions(
        predictions(prediction(model_version="2")).drop("name").withColumn("x", lit(1))
    )
    assert values(store.predictions.read(), "model_version", "name") == [("2", None)]


def test_views_use_half_open_date_ranges_and_exclude_declared_labels(store):
    store.add_features(features(*(flat_row("a", day(n)) for n in range(-2, 1))))
    inference_df = store.read_view(INFERENCE_VIEW, day(-2), TODAY)
    assert values(inference_df, "close_approach_date") == [day(-2), day(-1)]
    assert values(
        store.read_view(INFERENCE_VIEW, start=TODAY), "close_approach_date"
    ) == [TODAY]
    assert LABEL not in inference_df.columns
    assert LABEL in store.read_view(MONITORING_VIEW).columns


def test_view_definitions_persist_across_store_instances(spark, store):
    assert values(create_views(store), "n_rows", "n_columns") == [
        (0, 22),
        (0, 22),
        (0, 23),
    ]
    reopened_store = FeatureStore(spark, store.root.path)
    assert reopened_store.create_view(INFERENCE_VIEW) == reopened_store.view(
        "asteroid_features"
    )
    with pytest.raises(ValueError, match="another definition"):
        reopened_store.create_view(replace(INFERENCE_VIEW, labels=()))
    with pytest.raises(LookupError):
        reopened_store.view("asteroid_features", version=2)


def test_run_log_returns_last_successful_attempt(spark, store):
    store.runs.write("report", TODAY, rows(("a", MAY, 1)))
    store.runs.write("report", TODAY, rows(("b", MAY, 2)))
    with pytest.raises(Exception, match="disk full"):
        store.runs.write(
            "report", TODAY, spark.range(1).select(raise_error("disk full").cast("int"))
        )
    assert values(store.runs.read("report", TODAY)) == [("b", MAY, 2)]
    assert store.runs.runs("report") == ["2025-06-30"]
    with pytest.raises(LookupError):
        store.runs.read("report", day(1))
