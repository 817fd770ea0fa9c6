"""Tests for file-per-response archives, corrupt input and store rebuilds. All corruption is synthetic."""

import bz2
import gzip
import json
import os
import re
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException

from flybyte.dates import single_day
from flybyte.operators.archive import flatten_approaches, get_current_feature_rows
from flybyte.operators.catalog import flatten_catalog
from flybyte.operators.feed import flatten_feed
from flybyte.operators.orbits import latest_orbits
from flybyte.plans.archive import ORIGIN_TABLES, rebuild_store, write_archive
from flybyte.plans.ingest import ingest_day
from flybyte.plans.rejects import (
    CORRUPT_INPUT,
    build_quarantine_report,
    inspect_feed,
    quarantine_corrupt_records,
)
from flybyte.queries.streams import stream_orbit_table
from flybyte.schema import FEED_RESPONSE_SCHEMA
from flybyte.sources import landing
from flybyte.sources.documents import land_documents
from flybyte.sources.scratch import materialize
from flybyte.sources.tables import CATALOG, FEED, LOOKUPS, InputTables
from flybyte.streaming.ingest import stream_feed
from tests.builders import (
    ABSENT,
    NOON,
    TODAY,
    approach,
    catalog_response,
    day,
    feed,
    feed_response,
    append_input_file,
    lookup_response,
    lookups,
    neo,
    orbit,
    values,
)


@pytest.fixture
def archive(tmp_path):
    return tmp_path / "the archive"


@pytest.fixture
def archived(spark, tmp_path, archive):
    """Return a function that archives responses and returns the source and archive tables."""

    def archive_responses(responses):
        for table, rows in responses.items():
            append_input_file(tmp_path / "data", table, *rows)
        source_tables = InputTables(spark, str(tmp_path / "data"))
        write_archive(source_tables, str(archive))
        return source_tables, InputTables(spark, str(archive))

    return archive_responses


def write_file_with_mtime(path, content, mtime=NOON):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        content
        if isinstance(content, bytes)
        else json.dumps(content, indent=2).encode()
    )
    os.utime(path, (mtime.timestamp(),) * 2)


def reformat_body(response, transform):
    return response | {
        "body": transform(
            json.dumps(json.loads(response["body"]), indent=2, ensure_ascii=False)
        )
    }


def test_writes_one_body_file_per_successful_response(spark, archive):
    edge_case_ids = ["", "_a/../b c", "1%20+~@.json", "☄" * 300]
    pre_epoch = datetime(1969, 12, 31, 1, 2, 3, 456789, UTC)
    successful = [
        lookup_response(n - 1, neo(asteroid_id), fetched_at=pre_epoch)
        for n, asteroid_id in enumerate(edge_case_ids)
    ]
    successful += [
        lookup_response(7, neo(), body='\r\n{"cut'),
        lookup_response(8, neo(), body=""),
    ]
    failed = [
        lookup_response(9, neo(), http_status=500),
        lookup_response(10, neo(), body=None),
    ]
    for _ in range(2):
        land_documents(
            lookups(*successful, *successful, *failed),
            str(archive / f"{LOOKUPS}.documents"),
        )
    contents = [path.read_bytes() for path in archive.rglob("*") if path.is_file()]
    assert sorted(contents) == sorted(
        response["body"].encode() for response in successful
    )
    assert values(InputTables(spark, str(archive)).lookups) == values(
        lookups(*successful)
    )


def test_pretty_printed_truncated_and_empty_files_match_source_tables(archived):
    transforms = [
        str,
        lambda body: f"\n{body}\r\n",
        lambda body: body[:-9],
        lambda body: "",
    ]
    cases = [
        (n, neo(f"o{n % 3}", name="☄\n"), transform)
        for n, transform in enumerate(transforms)
    ]
    source_tables, archive_tables = archived(
        {
            FEED: [
                reformat_body(feed_response(n, asteroid), transform)
                for n, asteroid, transform in cases
            ],
            LOOKUPS: [
                reformat_body(lookup_response(n, asteroid), transform)
                for n, asteroid, transform in cases
            ],
            CATALOG: [
                reformat_body(catalog_response(n, n, asteroid), transform)
                for n, asteroid, transform in cases
            ],
        }
    )
    assert len(values(flatten_feed(archive_tables.feed))) == 2
    assert values(flatten_feed(archive_tables.feed)) == values(
        flatten_feed(source_tables.feed)
    )
    assert values(flatten_catalog(archive_tables.catalog)) == values(
        flatten_catalog(source_tables.catalog)
    )
    assert values(latest_orbits(archive_tables.lookups)) == values(
        latest_orbits(source_tables.lookups)
    )


def test_fetch_time_falls_back_to_mtime_for_request_only_filenames(
    spark, store, archive
):
    feed_dir = archive / f"{FEED}.documents"
    lookup_dir = archive / f"{LOOKUPS}.documents"
    write_file_with_mtime(
        feed_dir / "2025-06-30_2025-06-30.json",
        {"near_earth_objects": {"2025-06-30": [neo("a b")]}},
    )
    write_file_with_mtime(feed_dir / "June.json", {})
    write_file_with_mtime(
        lookup_dir / "a b.json",
        neo(orbital_data=orbit(0.2)),
        NOON + timedelta(seconds=1),
    )
    write_file_with_mtime(
        lookup_dir / "older" / "a b.json", neo(orbital_data=orbit(0.1))
    )
    archive_tables = InputTables(spark, str(archive))
    ingest_day(store, archive_tables.feed, archive_tables.lookups, TODAY)
    assert values(store.history.read(), "asteroid_id", "moid_au") == [("a b", 0.2)]
    assert values(archive_tables.feed, "fetched_at")[0].timestamp() == NOON.timestamp()
    assert quarantine_corrupt_records(store, archive_tables.scan(FEED), "feed") == {
        "misnamed": 1
    }
    assert values(
        stream_orbit_table(spark, str(archive)), "asteroid_id", "moid_au"
    ) == [("a b", 0.2)]


def test_rebuild_recovers_all_approaches_and_quarantines_corrupt_files(
    store, archive, archived
):
    approaches = [
        approach("2025-06-29"),
        approach(ABSENT),
        approach("2030-01-01", velocity="n/a"),
    ]
    later = NOON + timedelta(hours=1)
    archived(
        {
            FEED: [
                feed_response(
                    1,
                    neo("a", close_approach_data=approaches),
                    neo("no orbit"),
                    fetched_at=later,
                )
            ],
            LOOKUPS: [
                lookup_response(1, neo("a", orbital_data=orbit(0.1))),
                lookup_response(
                    2, neo("a", orbital_data=orbit(0.2), close_approach_data=[])
                ),
                *(
                    lookup_response(n, neo("a"), body=corrupt_body)
                    for n, corrupt_body in enumerate(["", "<html>", '{"id'], 3)
                ),
            ],
            CATALOG: [
                catalog_response(n, 99, neo("b", name=f"copy {n}"), neo("a"))
                for n in (1, 2)
            ],
        }
    )
    write_file_with_mtime(
        archive / f"{CATALOG}.documents" / "3.json", b'{"name": "\xff"}'
    )
    write_file_with_mtime(
        archive / f"{CATALOG}.documents" / "last.json",
        {"near_earth_objects": [neo("misnamed")]},
    )

    result = rebuild_store(store, str(archive))
    columns = "asteroid_id", "close_approach_date", "name", "moid_au"
    assert values(
        result.stored.batch, *columns, "origin", "response_id", "n_copies"
    ) == [
        ("a", day(-1), "Pebble", 0.2, "feed", 1, 1),
        ("a", TODAY, "Pebble", 0.2, "feed", 1, 4),
        ("b", TODAY, "copy 2", 0.04, "catalog", 2, 2),
    ]
    quarantined = dict(
        values(
            store.quarantine.read(CORRUPT_INPUT, "archive"), "damage", "damaged_text"
        )
    )
    assert result.damaged_files == dict.fromkeys(quarantined, 1)
    assert "misnamed" in quarantined.pop("misnamed")
    assert quarantined == {
        "empty": "",
        "not_an_object": "<html>",
        "cut_off_or_malformed": '{"id',
        "not_utf8": '{"name": "�"}',
    }
    snapshots = values(store.history.read()), values(store.latest.read())
    assert list(map(len, snapshots)) == [3, 2]
    rebuild_store(store, str(archive))
    assert (values(store.history.read()), values(store.latest.read())) == snapshots


@pytest.fixture
def listed(archived):
    """Return flattened approaches with one hot key, a few low-frequency keys and some invalid records."""
    hot_neo = neo("busy", close_approach_data=[approach("2025-06-29"), approach()])
    edge_cases = (
        neo(None),
        neo("undated", close_approach_data=[approach("soon")]),
        neo("nameless", name=None),
    )
    _, archive_tables = archived(
        {
            FEED: [
                feed_response(1, *[hot_neo] * 5, neo("rare"), *edge_cases),
                feed_response(2, hot_neo),
            ],
            LOOKUPS: [
                lookup_response(3, neo("busy", orbital_data=orbit(0.1))),
                lookup_response(4, neo("rare", orbital_data=orbit(ABSENT))),
            ],
            CATALOG: [
                catalog_response(5, 0, hot_neo, hot_neo, neo("rare"), *edge_cases),
                catalog_response(6, 1),
            ],
        }
    )
    return materialize(
        flatten_approaches(
            {
                origin: archive_tables.scan(table)
                for origin, table in ORIGIN_TABLES.items()
            }
        )
    )


def test_deduplication_is_independent_of_hot_key_limit(listed, monkeypatch):
    columns = (
        "asteroid_id",
        "close_approach_date",
        "name",
        "moid_au",
        "origin",
        "response_id",
        "n_copies",
    )
    for max_hot_keys in (1, 3, 1_000):
        monkeypatch.setattr(
            "flybyte.operators.keyed.MAX_HOT_KEYS", max_hot_keys, raising=False
        )
        assert values(get_current_feature_rows(listed), *columns) == [
            ("busy", day(-1), "Pebble", 0.1, "feed", 2, 8),
            ("busy", TODAY, "Pebble", 0.1, "lookup", 3, 9),
            ("nameless", TODAY, None, 0.04, "catalog", 5, 1),
            ("rare", TODAY, "Pebble", 0.04, "catalog", 5, 1),
        ]
    assert values(get_current_feature_rows(listed.limit(0))) == []


def test_deduplication_repartitions_by_asteroid_id_without_broadcast(listed, plan):
    plan_text = plan(get_current_feature_rows(listed))
    assert re.search(
        r"hashpartitioning\(asteroid_id#\d+, \d+\), REPARTITION_BY_COL", plan_text
    )
    assert "Broadcast" not in plan_text


def test_document_scan_is_distributed_and_partitioned_by_input_size(
    spark, archive, monkeypatch
):
    monkeypatch.setattr("flybyte.sources.documents._TASK_BYTES", 20_000, raising=False)
    parallelism = spark.sparkContext.defaultParallelism
    asteroid_ids = sorted(f"o{n}" for n in range(10 * parallelism))
    for asteroid_id in asteroid_ids:
        write_file_with_mtime(
            archive / f"{LOOKUPS}.documents" / "2025" / "June" / f"{asteroid_id}.json",
            neo(asteroid_id),
        )
    scanned_df = InputTables(spark, str(archive)).scan(LOOKUPS)
    assert scanned_df.inputFiles() == []
    assert scanned_df.rdd.getNumPartitions() > 2 * parallelism
    assert values(scanned_df, "asteroid_id") == asteroid_ids


def test_scan_matches_spark_text_reader(spark, archive):
    lookup_dir = archive / f"{LOOKUPS}.documents"
    body = json.dumps(neo()).encode()
    hidden_files = ["_draft", ".a.json", "_old/a.json", "a.json._COPYING_"]
    for name in [
        *hidden_files,
        "_day=1/a.json",
        "x/y/a b%20#?+&é\N{NO-BREAK SPACE}^|.json",
    ]:
        write_file_with_mtime(lookup_dir / name, body)
    write_file_with_mtime(lookup_dir / "b.json.gz", gzip.compress(body))
    write_file_with_mtime(lookup_dir / "c.json.bz2", bz2.compress(body))
    write_file_with_mtime(
        lookup_dir / "d.json.zst", pa.compress(body, "zstd", asbytes=True)
    )
    expected_df = spark.read.text(
        str(lookup_dir), wholetext=True, recursiveFileLookup=True
    )
    actual = values(InputTables(spark, str(archive)).scan(LOOKUPS), "file", "body")
    assert actual == values(expected_df, "_metadata.file_path", "value")
    assert [text for _, text in actual] == [body.decode()] * 5


def test_rebuild_tolerates_truncated_gzip_file_and_empty_directory(store, archive):
    compressed = gzip.compress(json.dumps(neo("a", orbital_data=orbit(0.1))).encode())
    write_file_with_mtime(archive / f"{LOOKUPS}.documents" / "a.json.gz", compressed)
    write_file_with_mtime(
        archive / f"{LOOKUPS}.documents" / "b.json.gz", compressed[:-20]
    )
    (archive / f"{FEED}.documents").mkdir()
    assert rebuild_store(store, str(archive)).damaged_files == {"not_utf8": 1}
    assert values(store.history.read(), "asteroid_id") == ["a"]


def test_rebuild_raises_when_archive_is_missing(store, archive):
    with pytest.raises(FileNotFoundError):
        rebuild_store(store, str(archive))


def test_corrupt_lines_are_counted_and_quarantined_without_failing_scan(
    spark, store, tmp_path, caplog
):
    valid_line = json.dumps(
        {"response_id": 7, "end_date": "2025-06-30", "http_status": 200, "body": "{}"}
    )
    corrupt_lines = [
        '{"response_id": 4, "bo',
        '{"body":"{}"}',
        valid_line.replace("7", '"seven"'),
    ]
    landing.land_feed(feed(feed_response(1, neo())), str(tmp_path / "feed"))
    write_file_with_mtime(
        tmp_path / "feed" / "start_date=2025-06-30" / "torn.json",
        "\n".join([*corrupt_lines, valid_line]).encode(),
    )
    write_file_with_mtime(
        tmp_path / "feed" / "start_date=2025-06-01" / "torn.json", b"another day"
    )

    scanned_df = landing.scan_lines(
        spark.read, str(tmp_path / "feed"), FEED_RESPONSE_SCHEMA
    )
    summary_df = inspect_feed(
        store, landing.filter_feed_by_date(scanned_df, single_day(TODAY)), "today"
    )
    assert values(summary_df, "response_id", "n_objects") == [(1, 1), (7, 0)]
    quarantined_df = store.quarantine.read(CORRUPT_INPUT, "today")
    assert values(
        quarantined_df.filter("damage = 'unreadable_line'"), "damaged_text"
    ) == sorted(corrupt_lines[::2])
    assert [
        file.endswith("2025-06-30/torn.json") for file in values(quarantined_df, "file")
    ] == [True] * 3
    assert "'unreadable_line': 2" in caplog.text
    assert quarantine_corrupt_records(store, scanned_df, "all") == {
        "unreadable_line": 3,
        "incomplete_line": 1,
    }


def test_stream_quarantines_corrupt_lines_and_files_exactly_once(
    spark, store, archive, monkeypatch
):
    def raise_interrupted(_):
        raise InterruptedError

    def run_stream():
        stream_feed(
            store, input_tables.stream(FEED), input_tables.stream(LOOKUPS)
        ).awaitTermination()

    input_tables = InputTables(spark, str(archive))
    landing.land_feed(feed(feed_response(1, neo("a"))), str(archive / f"{FEED}.json"))
    write_file_with_mtime(
        archive / f"{FEED}.json" / "start_date=2025-06-30" / "torn.json",
        b'{"respo\n{"bo\n{"body":"{}"}',
    )
    write_file_with_mtime(archive / f"{LOOKUPS}.documents" / "a.json", neo("a"))
    write_file_with_mtime(archive / f"{LOOKUPS}.documents" / "a.txt", b"stray")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(store, "table", raise_interrupted)
        run_stream()
    run_stream()
    assert values(store.history.read(), "asteroid_id") == ["a"]
    actual = [
        (run, os.path.basename(file), *rest)
        for run, file, *rest in values(build_quarantine_report(store))
    ]
    incomplete_line = '{"start_date":"2025-06-30","body":"{}"}'
    assert actual == [
        (
            "feed_with_lookups_stream_0",
            "torn.json",
            "incomplete_line",
            1,
            incomplete_line,
        ),
        ("feed_with_lookups_stream_0", "torn.json", "unreadable_line", 2, '{"bo'),
        ("feed_with_lookups_stream_0", "a.txt", "misnamed", 1, "stray"),
    ]


def test_quarantine_report_covers_all_runs_and_is_empty_without_corrupt_records(
    spark, store, archive
):
    expected_dtypes = build_quarantine_report(store).dtypes
    assert values(build_quarantine_report(store)) == []
    write_file_with_mtime(archive / f"{LOOKUPS}.json" / "torn.json", b"x" * 1_000)
    for run in ("first", "a+b 100%", "first"):
        quarantine_corrupt_records(
            store, InputTables(spark, str(archive)).scan(LOOKUPS), run
        )
    report_df = build_quarantine_report(store)
    assert values(report_df, "run", "n_damaged") == [("a+b 100%", 1), ("first", 1)]
    assert (report_df.dtypes, values(report_df, "example")) == (
        expected_dtypes,
        ["x" * 200] * 2,
    )
