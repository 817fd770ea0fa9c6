"""DuckDB SQL for the queries over landed responses."""

from flybyte.queries.shared_sql import (
    CATALOG_ROWS,
    CURRENT_PAGES,
    ENRICHED_FEED,
    FEATURE_COLUMNS_SQL,
    FEED_ENTRIES,
    FLAT_COLUMNS_SQL,
    LOOKUP_ORBITS,
    LATEST_ORBITS,
    ORBIT_COLUMNS_SQL,
    PARSED,
    as_date,
    add_derived_features,
    documents,
    first_row_per_key,
    flatten_catalog_pages,
    filter_valid_rows,
    utc_day,
    with_flat_columns,
)
from flybyte.schema import ORBITAL_FEATURES

TYPED_ORBIT = f"""
    {", ".join(ORBITAL_FEATURES)}, {as_date("first_observation_date")} AS first_observation_date"""

FEED_SCAN = f"""
    SELECT response_id, start_date, end_date,
           coalesce(len(json_keys(doc, '$.near_earth_objects')), 0)::INTEGER AS n_dates,
           len(json_extract(doc, '$.near_earth_objects.*[*]')) AS n_objects,
           start_date = '2025-06-30' AND end_date = '2025-06-30' AS in_daily_window,
           least(start_date, end_date) >= '2025-06-23'
               AND greatest(start_date, end_date) <= '2025-06-29' AS in_weekly_window
    FROM ({documents("feed_responses")}) WHERE doc IS NOT NULL"""

CATALOG_SCAN = f"""
    SELECT page_number, response_id, total_pages,
           json_extract_string(doc, '$.page.total_elements')::BIGINT AS total_elements,
           len(json_extract(doc, '$.near_earth_objects[*]'))::INTEGER AS n_objects, n_fetches
    FROM ({CURRENT_PAGES})
    JOIN (SELECT page_number, count(DISTINCT response_id) AS n_fetches
          FROM catalog_responses GROUP BY ALL) USING (page_number)"""

FEED_IDS = f"""
    SELECT response_id, date_key, list_position, asteroid_id
    FROM ({FEED_ENTRIES}) WHERE asteroid_id IS NOT NULL"""

FEED_FLATTEN = f"""
    SELECT response_id, date_key, list_position, {FLAT_COLUMNS_SQL} FROM ({FEED_ENTRIES}) WHERE reason IS NULL"""

CATALOG_FLATTEN = (
    f"SELECT page_number, list_position, {FLAT_COLUMNS_SQL} FROM ({CATALOG_ROWS})"
)

_NEWEST_USABLE_LOOKUPS = first_row_per_key(
    f"FROM ({documents('lookup_responses')}) WHERE doc IS NOT NULL",
    "asteroid_id",
    "response_id DESC",
)
_LOOKUP_APPROACHES = with_flat_columns(
    f"""
    SELECT response_id, (place - 1)::INTEGER AS list_position, doc AS obj, ca
    FROM ({_NEWEST_USABLE_LOOKUPS}),
         unnest(json_extract(doc, '$.close_approach_data[*]')) WITH ORDINALITY AS listed(ca, place)"""
)

LOOKUP_FLATTEN = f"""
    SELECT response_id, list_position, {FLAT_COLUMNS_SQL} FROM ({_LOOKUP_APPROACHES}) WHERE reason IS NULL"""

CATALOG_FIRST_COPIES = first_row_per_key(
    f"""
    SELECT {FLAT_COLUMNS_SQL}, page_number, list_position, count(*) OVER (PARTITION BY asteroid_id) AS n_copies
    FROM ({CATALOG_ROWS})""",
    "asteroid_id",
    "page_number, list_position",
)

CATALOG_PAGE_GAPS = f"""
    WITH present AS ({CURRENT_PAGES}),
    absent AS (
        SELECT page, page - row_number() OVER (ORDER BY page) AS gap
        FROM (SELECT unnest(range(max(total_pages))) AS page FROM present)
        WHERE page NOT IN (SELECT page_number FROM present))
    SELECT min(page) AS start_page, count(*) AS max_pages,
           count(*) FILTER (page IN (SELECT page_number FROM catalog_responses)) AS n_failed_pages
    FROM absent GROUP BY gap"""

ORBITAL_CAST = f"""
    SELECT lookup_response_id, looked_up_at AS fetched_at, asteroid_id, {TYPED_ORBIT}
    FROM ({LOOKUP_ORBITS}) WHERE usable"""

ORBITAL_LOOKUP = f"""
    SELECT asteroid_id, n_mentions, lookup_response_id, {TYPED_ORBIT}
    FROM (SELECT asteroid_id, count(*) AS n_mentions FROM ({FEED_IDS}) GROUP BY ALL)
    LEFT JOIN ({LATEST_ORBITS}) USING (asteroid_id)"""

ORBITAL_ENRICH = f"""
    SELECT response_id, date_key, list_position, lookup_response_id, {FLAT_COLUMNS_SQL} FROM ({ENRICHED_FEED})"""

POINT_IN_TIME_ENRICH = f"""
    SELECT response_id, date_key, list_position, listed.asteroid_id, lookup_response_id, {TYPED_ORBIT}
    FROM (SELECT * EXCLUDE ({ORBIT_COLUMNS_SQL}) FROM ({FEED_ENTRIES})) AS listed
    LEFT JOIN ({LOOKUP_ORBITS}) AS known
           ON usable AND known.asteroid_id = listed.asteroid_id AND looked_up_at <= fetched_at
    WHERE listed.asteroid_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY response_id, date_key, list_position
                               ORDER BY looked_up_at DESC, lookup_response_id DESC) = 1"""

_ORBITS_WITH_MOID = first_row_per_key(
    f"FROM ({LOOKUP_ORBITS}) WHERE moid_au IS NOT NULL",
    "asteroid_id",
    "lookup_response_id DESC",
)
_REPAIRED_ROWS = f"""
    SELECT * FROM (SELECT DISTINCT * EXCLUDE ({ORBIT_COLUMNS_SQL}) FROM ({PARSED}) WHERE moid_au IS NULL)
    JOIN ({_ORBITS_WITH_MOID}) USING (asteroid_id)"""

ORBIT_GAP_REPAIR = f"""
    SELECT ingest_seq, lookup_response_id, {FEATURE_COLUMNS_SQL} FROM ({add_derived_features(filter_valid_rows(_REPAIRED_ROWS))})"""

INGEST_SUMMARY = f"""
    SELECT calls.start_date, calls.end_date,
           count(DISTINCT response_id) AS n_responses,
           count(DISTINCT response_id) FILTER (usable) AS n_usable,
           count(list_position) AS objects_received,
           count(asteroid_id) FILTER (reason IS NULL) AS rows_parsed,
           count(*) FILTER (reason IS NULL AND is_potentially_hazardous = 1) AS hazardous_rows,
           count(DISTINCT asteroid_id) FILTER (reason IS NULL) AS unique_objects
    FROM (SELECT * EXCLUDE (doc), doc IS NOT NULL AS usable
          FROM ({documents("feed_responses")})) AS calls
    LEFT JOIN ({FEED_ENTRIES}) USING (response_id)
    GROUP BY ALL"""

REJECTED_OBJECTS = f"""
    SELECT 'feed' AS origin, response_id, date_key, list_position, asteroid_id, reason
    FROM ({FEED_ENTRIES}) WHERE reason IS NOT NULL
    UNION ALL
    SELECT 'catalog', response_id, '', list_position, asteroid_id, reason
    FROM ({flatten_catalog_pages(documents("catalog_responses"))}) WHERE reason IS NOT NULL"""

RESPONSE_HEALTH = " UNION ALL ".join(f"""
    SELECT '{origin}' AS origin, {utc_day("fetched_at")} AS fetch_date,
           count(*) AS n_responses, sum(deliveries - 1)::BIGINT AS n_redelivered,
           count(*) FILTER (http_status IS NULL) AS n_timeouts,
           count(*) FILTER (http_status = 429) AS n_rate_limited,
           count(*) FILTER (http_status NOT IN (200, 429)) AS n_http_errors,
           count(*) FILTER (http_status = 200 AND doc IS NULL) AS n_broken,
           count(doc) AS n_usable
    FROM ({documents(f"{origin}_responses")})
    JOIN (SELECT response_id, count(*) AS deliveries
          FROM {origin}_responses GROUP BY ALL) USING (response_id)
    GROUP BY ALL""" for origin in ("feed", "lookup", "catalog"))
