"""DuckDB SQL for the queries that derive and store feature rows."""

from flybyte.operators.orbits import OBJECT_COLUMNS
from flybyte.queries.shared_sql import (
    CATALOG_ROWS,
    CURRENT_PAGES,
    ENRICHED_FEED,
    FEATURE_COLUMNS_SQL,
    MODEL_FEATURES_SQL,
    FEED_ENTRIES,
    FLAT_COLUMNS_SQL,
    HISTORY,
    KEY_SQL,
    LATEST,
    LOOKUP_ORBITS,
    LATEST_ORBITS,
    LATEST_PARSED,
    ORBIT_COLUMNS_SQL,
    PARSED,
    STORED,
    as_date,
    add_derived_features,
    documents,
    first_row_per_key,
    filter_valid_rows,
    utc_day,
    with_flat_columns,
)
from flybyte.schema import APPROACH_KEY, FLAT_COLUMNS, MODEL_FEATURES


def feed_batch_sql(start_date: str = "0001-01-01", end_date: str = "9999-12-31") -> str:
    """Return SQL for the latest valid row per approach from feed requests within an inclusive date range."""
    feed_sql = f"""
    FROM ({ENRICHED_FEED})
    WHERE least(start_date, end_date) >= '{start_date}' AND greatest(start_date, end_date) <= '{end_date}'"""
    return first_row_per_key(
        filter_valid_rows(feed_sql),
        KEY_SQL,
        "response_id DESC, date_key DESC, list_position DESC",
    )


def history_after_upserts(*batches: str) -> str:
    """Return SQL for the history table after upserting the batches in order."""
    return _merge_batches(batches, KEY_SQL, "turn DESC")


def latest_after_upserts(*batches: str) -> str:
    """Return SQL for the latest-per-object table after upserting the batches in order."""
    return _merge_batches(batches, "asteroid_id", "close_approach_date DESC, turn DESC")


def _merge_batches(batches: tuple[str, ...], merge_key: str, order_by: str) -> str:
    union_sql = " UNION ALL ".join(
        f"SELECT {FLAT_COLUMNS_SQL}, {batch_index} AS turn FROM ({batch_sql})"
        for batch_index, batch_sql in enumerate((STORED, *batches))
    )
    return f"SELECT {FEATURE_COLUMNS_SQL} FROM ({add_derived_features(first_row_per_key(union_sql, merge_key, order_by))})"


def _catalog_batch_sql(page_filter: str) -> str:
    catalog_sql = f"FROM ({CATALOG_ROWS}) WHERE {page_filter}"
    return filter_valid_rows(
        first_row_per_key(catalog_sql, "asteroid_id", "page_number, list_position")
    )


DERIVE_FEATURES = f"SELECT ingest_seq, {FEATURE_COLUMNS_SQL} FROM ({add_derived_features(filter_valid_rows(PARSED))})"

_VALIDATION_RULES = {
    "null_id": "asteroid_id IS NULL",
    "null_approach_date": "close_approach_date IS NULL",
    "invalid_approach_date": (
        f"close_approach_date IS NOT NULL AND {as_date('close_approach_date')} IS NULL"
    ),
    "invalid_first_observation_date": (
        f"first_observation_date IS NOT NULL AND {as_date('first_observation_date')} IS NULL"
    ),
    "missing_diameter_min": "est_diameter_min_km IS NULL",
    "missing_magnitude": "absolute_magnitude_h IS NULL",
    "missing_moid": "moid_au IS NULL",
}

ROW_VALIDATION_REPORT = " UNION ALL ".join(
    f"""
    SELECT '{rule}' AS rule, count(*) FILTER (broken) AS n_rows,
           count(DISTINCT asteroid_id) FILTER (broken) AS n_objects,
           coalesce(avg(broken::INTEGER), 0) AS share, min(ingest_seq) FILTER (broken) AS first_seq,
           '{rule}' <> 'invalid_first_observation_date' AS blocks_storage
    FROM (SELECT DISTINCT *, {predicate} AS broken FROM ({PARSED}))"""
    for rule, predicate in _VALIDATION_RULES.items()
)

FEATURE_MATRIX = f"""
    SELECT asteroid_id, [{MODEL_FEATURES_SQL}] AS features, is_potentially_hazardous AS label FROM ({LATEST})"""

_PARSED_AS_OF_JUNE = f"""
    SELECT *, count(DISTINCT ingest_seq) OVER (PARTITION BY {KEY_SQL}) AS n_versions
    FROM ({filter_valid_rows(PARSED)}) WHERE {utc_day("landed_at")} < '2025-06-01'"""

HISTORY_AS_OF = f"""
    SELECT {FEATURE_COLUMNS_SQL}, ingest_seq, n_versions
    FROM ({add_derived_features(first_row_per_key(_PARSED_AS_OF_JUNE, KEY_SQL, "ingest_seq DESC"))})"""

_CHANGED_COLUMN_COUNT = " + ".join(
    f"(batch.{name} IS DISTINCT FROM kept.{name})::INTEGER"
    for name in FLAT_COLUMNS
    if name not in APPROACH_KEY
)

UPSERT_CHANGE_REPORT = f"""
    SELECT {KEY_SQL}, ingest_seq,
           CASE WHEN kept.moid_au IS NULL THEN 'insert'
                WHEN {_CHANGED_COLUMN_COUNT} > 0 THEN 'update' ELSE 'unchanged' END AS action,
           CASE WHEN kept.moid_au IS NOT NULL THEN {_CHANGED_COLUMN_COUNT} END AS n_changed,
           batch.is_potentially_hazardous <> kept.is_potentially_hazardous AS label_changed
    FROM ({LATEST_PARSED}) AS batch LEFT JOIN ({STORED}) AS kept USING ({KEY_SQL})"""

LABEL_REVISIONS = """
    SELECT asteroid_id, ingest_seq, lag(ingest_seq) OVER by_object AS previous_seq, landed_at,
           lag(is_potentially_hazardous) OVER by_object AS old_label,
           is_potentially_hazardous AS new_label
    FROM (SELECT DISTINCT * FROM parsed_approaches WHERE asteroid_id IS NOT NULL)
    WINDOW by_object AS (PARTITION BY asteroid_id ORDER BY ingest_seq)
    QUALIFY old_label <> new_label"""

TABLE_SCAN = f"SELECT {FEATURE_COLUMNS_SQL} FROM ({HISTORY})"

HISTORY_UPSERT = history_after_upserts(LATEST_PARSED)

LATEST_PER_OBJECT = latest_after_upserts(LATEST_PARSED)

DAILY_FEED_INGEST = history_after_upserts(feed_batch_sql("2025-06-30", "2025-06-30"))

WEEKLY_FEED_INGEST = latest_after_upserts(feed_batch_sql("2025-06-23", "2025-06-29"))

FEED_CATCHUP_INGEST = f"""
    SELECT {FEATURE_COLUMNS_SQL}, response_id, coalesce(known, false) AS replaces_stored
    FROM ({add_derived_features(feed_batch_sql())})
    LEFT JOIN (SELECT {KEY_SQL}, true AS known FROM approach_history) USING ({KEY_SQL})"""

CATALOG_BACKFILL = history_after_upserts(_catalog_batch_sql("page_number >= 0"))

_MIDPOINT_PAGE = f"(SELECT max(page_number) // 2 FROM ({CURRENT_PAGES}))"

CATALOG_BACKFILL_RESUME = latest_after_upserts(
    _catalog_batch_sql(f"page_number BETWEEN 0 AND {_MIDPOINT_PAGE}"),
    _catalog_batch_sql(f"page_number > {_MIDPOINT_PAGE}"),
)

_FLATTENED_LOOKUPS = with_flat_columns(f"""
    SELECT asteroid_id AS requested_id, response_id, doc AS obj,
           json_extract(doc, '$.close_approach_data[0]') AS ca
    FROM ({documents("lookup_responses")})""")

_REVISIONS = first_row_per_key(
    f"""
    SELECT * REPLACE ({as_date("first_observation_date")} AS first_observation_date) FROM ({_FLATTENED_LOOKUPS})
    WHERE reason IS NULL AND est_diameter_min_km + absolute_magnitude_h + moid_au IS NOT NULL""",
    "requested_id",
    "response_id DESC",
)

_REVISED_ROWS = f"""
    SELECT {", ".join(f"{'fresh' if name in OBJECT_COLUMNS else 'kept'}.{name}" for name in FLAT_COLUMNS)},
           response_id AS lookup_response_id, kept.is_potentially_hazardous AS old_label
    FROM ({STORED}) AS kept JOIN ({_REVISIONS}) AS fresh ON kept.asteroid_id = requested_id
    WHERE {" OR ".join(f"kept.{name} IS DISTINCT FROM fresh.{name}" for name in OBJECT_COLUMNS)}"""

REVISION_REFRESH_JOB = f"SELECT {FEATURE_COLUMNS_SQL}, lookup_response_id, old_label FROM ({add_derived_features(_REVISED_ROWS)})"

_INGEST_OUTCOMES = (
    "malformed",
    "no_orbit",
    "incomplete",
    "bad_date",
    "repeated",
    "replaced",
    "inserted",
)

FEED_INGEST_LEDGER = f"""
    WITH listed AS (
        SELECT {utc_day("fetched_at")} AS run_date, asteroid_id, reason, is_potentially_hazardous,
               {as_date("close_approach_date")} AS approach_day,
               CASE WHEN reason IS NOT NULL THEN 'malformed'
                    WHEN orbit.moid_au IS NULL THEN 'no_orbit'
                    WHEN est_diameter_min_km + absolute_magnitude_h IS NULL THEN 'incomplete'
                    WHEN approach_day IS NULL THEN 'bad_date' END AS loss
        FROM ({FEED_ENTRIES}) LEFT JOIN ({LATEST_ORBITS}) AS orbit USING (asteroid_id)),
    judged AS (
        SELECT *, CASE WHEN loss IS NOT NULL THEN loss
                       WHEN lag(run_date) OVER copies = run_date THEN 'repeated'
                       WHEN is_stored OR lag(run_date) OVER copies IS NOT NULL THEN 'replaced'
                       ELSE 'inserted' END AS fate
        FROM listed LEFT JOIN (SELECT {KEY_SQL} AS approach_day, true AS is_stored FROM approach_history)
             USING (asteroid_id, approach_day)
        WINDOW copies AS (PARTITION BY asteroid_id, approach_day, loss ORDER BY run_date))
    SELECT run_date, count(fate) AS objects_received, count(fate) FILTER (reason IS NULL) AS rows_parsed,
           count(fate) FILTER (reason IS NULL AND is_potentially_hazardous = 1) AS hazardous_rows,
           {", ".join(f"count(*) FILTER (fate = '{outcome}') AS n_{outcome}" for outcome in _INGEST_OUTCOMES)},
           ((SELECT count(*) FROM approach_history) + sum(n_inserted) OVER (ORDER BY run_date))::BIGINT
               AS history_rows
    FROM (SELECT DISTINCT {utc_day("fetched_at")} AS run_date
          FROM ({documents("feed_responses")}) WHERE doc IS NOT NULL)
    LEFT JOIN judged USING (run_date) GROUP BY run_date"""

FEATURE_VIEWS_JOB = " UNION ALL ".join(
    f"""
    SELECT '{view_name}' AS view_name, count(*) AS n_rows, count(DISTINCT asteroid_id) AS n_objects,
           {22 + includes_label} AS n_columns, {includes_label} AS shows_label,
           min(close_approach_date) AS first_date, max(close_approach_date) AS last_date
    FROM ({source_sql})"""
    for view_name, source_sql, includes_label in (
        ("asteroid_features", HISTORY, False),
        ("asteroid_training_dedup", LATEST, False),
        ("asteroid_features_monitoring", HISTORY, True),
    )
)

VIEW_BATCH_READ = f"""
    SELECT * EXCLUDE (is_potentially_hazardous) FROM ({HISTORY})
    WHERE close_approach_date >= '2025-03-25' AND close_approach_date < '2025-06-30'"""

_ARCHIVED_APPROACHES = with_flat_columns(
    f"""
    SELECT * EXCLUDE (objects)
    FROM (SELECT 'feed' AS origin, response_id, fetched_at, date_key, json_extract(listed, '$[*]') AS objects
          FROM (SELECT response_id, fetched_at, unnest(json_keys(doc, '$.near_earth_objects')) AS date_key,
                       unnest(json_extract(doc, '$.near_earth_objects.*')) AS listed
                FROM ({documents("feed_responses")}))
          UNION ALL
          SELECT 'catalog', response_id, fetched_at, NULL, json_extract(doc, '$.near_earth_objects[*]')
          FROM ({documents("catalog_responses")})
          UNION ALL
          SELECT 'lookup', response_id, fetched_at, NULL, [doc::JSON]
          FROM ({documents("lookup_responses")})),
         unnest(objects) WITH ORDINALITY AS entries(obj, object_place),
         unnest(json_extract(obj, '$.close_approach_data[*]')) WITH ORDINALITY AS passes(ca, pass_place)""",
    fallback_date="date_key",
)

_USABLE_ORBITS = first_row_per_key(
    f"FROM ({LOOKUP_ORBITS}) WHERE usable", "asteroid_id", "lookup_response_id DESC"
)

_VALID_ARCHIVED_ROWS = filter_valid_rows(f"""
    WITH approaches AS MATERIALIZED (FROM ({_ARCHIVED_APPROACHES}) WHERE reason IS NULL)
    FROM approaches WHERE origin <> 'feed'
    UNION ALL BY NAME
    FROM (SELECT * EXCLUDE ({ORBIT_COLUMNS_SQL}) FROM approaches WHERE origin = 'feed')
    JOIN ({_USABLE_ORBITS}) USING (asteroid_id)""")

ARCHIVE_REBUILD_JOB = f"""
    SELECT {FEATURE_COLUMNS_SQL}, origin, response_id, count(*) OVER (PARTITION BY {KEY_SQL}) AS n_copies
    FROM ({add_derived_features(_VALID_ARCHIVED_ROWS)})
    QUALIFY row_number() OVER (
        PARTITION BY {KEY_SQL}
        ORDER BY (fetched_at, origin, response_id, date_key, object_place, pass_place) DESC) = 1"""

_OBJECT_FEATURES = ", ".join(name for name in OBJECT_COLUMNS if name in MODEL_FEATURES)

SQL_STORE_AUDIT_JOB = f"""
    SELECT close_approach_date, count(label) AS n_approaches,
           count(*) FILTER (age = 1) AS n_latest,
           count(model_version) AS n_predictions,
           count(*) FILTER (model_version IS NULL) AS n_unscored,
           count(*) FILTER (model_version IS NULL AND label = 1) AS n_unscored_hazardous,
           count(*) FILTER (label IS NULL) AS n_orphaned,
           count(*) FILTER (label <> latest_label) AS n_label_conflicts,
           count(*) FILTER (measures IS DISTINCT FROM latest_measures) AS n_feature_conflicts
    FROM (SELECT *, row_number() OVER newest AS age, first(label) OVER newest AS latest_label,
                 first(measures) OVER newest AS latest_measures
          FROM (SELECT {KEY_SQL}, is_potentially_hazardous AS label, [{_OBJECT_FEATURES}] AS measures
                FROM ({STORED}))
          WINDOW newest AS (PARTITION BY asteroid_id ORDER BY close_approach_date DESC))
    FULL JOIN stored_predictions USING ({KEY_SQL})
    GROUP BY ALL"""
