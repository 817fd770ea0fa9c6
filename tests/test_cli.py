import pytest

from flybyte.cli import main
from flybyte.errors import InvalidDateError
from flybyte.schema import CATALOG_RESPONSE_SCHEMA
from flybyte.sources.landing import land_responses
from flybyte.sources.tables import CATALOG, FEED, LOOKUPS, PARSED
from tests.builders import (
    approach,
    catalog_response,
    feed_response,
    records_to_df,
    append_input_file,
    lookup_response,
    neo,
    orbit,
    parsed_row,
    values,
)


@pytest.fixture
def run(tmp_path):
    path_args = ["--data", str(tmp_path / "data"), "--store", str(tmp_path / "store")]
    return lambda *args: main([*path_args, "--run-date", "2025-06-30", *args])


def test_commands_run_end_to_end_on_shared_store(spark, run, tmp_path, capsys):
    catalog_objects = [
        neo(
            f"o{n}",
            orbital_data=orbit(0.01 if n % 2 else 0.3),
            is_potentially_hazardous_asteroid=bool(n % 2),
            close_approach_data=[approach("2025-06-01")],
        )
        for n in range(30)
    ]
    append_input_file(
        tmp_path / "data", CATALOG, catalog_response(1, 0, *catalog_objects)
    )
    append_input_file(tmp_path / "data", FEED, feed_response(1, neo("fed")))
    append_input_file(tmp_path / "data", LOOKUPS, lookup_response(1, neo("fed")))
    append_input_file(tmp_path / "data", PARSED, parsed_row(2, "streamed", moid_au=0.4))
    append_input_file(
        tmp_path / "data", PARSED, parsed_row(1, "streamed", moid_au=0.01)
    )

    run("backfill")
    run("train", "--trees", "1")
    options = (
        "--trees",
        "1",
        "--min-gain",
        "9",
        "--validation-share",
        "0",
        "--force-promote",
    )
    run("--output", str(tmp_path / "summary"), "train", *options)
    assert values(
        spark.read.parquet(str(tmp_path / "summary")), "n_validation", "roc_auc"
    ) == [(0, 0.5)]
    run("ingest", "daily")
    run("score", "daily", "--model-version", "1")
    run("--output", str(tmp_path / "rescored"), "rollback", "1")
    assert spark.read.parquet(str(tmp_path / "rescored")).isEmpty()
    run("stream", "scoring", "--max-files", "1")
    run("--output", str(tmp_path / "board"), "leaderboard", "--preset", "today")
    leaderboard = values(
        spark.read.parquet(str(tmp_path / "board")), "risk_rank", "id", "status"
    )
    assert leaderboard == [(1, "fed", "Hazardous"), (2, "streamed", "Safe")]

    capsys.readouterr()
    run("report", "--start-date", "2025-06-01")
    assert "v1|     2025-06-22|" in capsys.readouterr().out
    run("compact")
    run("superseded")
    assert "asteroid_features_dedup_v1/0-" in capsys.readouterr().out


def test_store_rebuilt_from_archive_is_queryable_with_sql(run, tmp_path, capsys):
    append_input_file(
        tmp_path / "data", CATALOG, catalog_response(1, 0, neo("recovered"))
    )
    run("archive", str(tmp_path / "archive"))
    run("--buckets", "2", "rebuild", str(tmp_path / "archive"))
    run("sql", "SELECT asteroid_id FROM asteroid_training_dedup")
    assert "recovered" in capsys.readouterr().out


def test_backfill_reports_corrupt_lines_and_rebucketing_preserves_data(
    run, tmp_path, capsys
):
    catalog_dir = tmp_path / "data" / f"{CATALOG}.json"
    land_responses(
        records_to_df([catalog_response(1, 0, neo("sound"))], CATALOG_RESPONSE_SCHEMA),
        str(catalog_dir),
    )
    # The truncated JSON line is synthetic test data.
    (catalog_dir / "torn.json").write_text('{"response_id": 2, "page')
    run("backfill")
    run("rebucket", "3")
    run("damage")
    run("sql", "SELECT asteroid_id FROM asteroid_features")
    output = capsys.readouterr().out
    assert "unreadable_line" in output and "sound" in output


def test_rejects_malformed_and_missing_dates(run):
    with pytest.raises(SystemExit):
        run("report", "--start-date", "June")
    with pytest.raises(InvalidDateError):
        run("score", "range", "--start-date", "2025-06-01")
