"""Extract approaches from all archived API responses, regardless of endpoint or age."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    create_map,
    explode_outer,
    isnull,
    lit,
    posexplode_outer,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, MapType

from flybyte.functions.objects import OBJECT_SCHEMA
from flybyte.operators.entries import ENTRY, explode_approaches, filter_well_formed
from flybyte.operators.features import filter_storable_rows, with_derived_features
from flybyte.operators.keyed import find_hot_keys, keep_last
from flybyte.operators.orbits import attach_orbits
from flybyte.operators.responses import (
    DAMAGE,
    DAMAGE_COLUMNS,
    extract_body_field,
    parse_and_validate_responses,
)
from flybyte.schema import (
    APPROACH_KEY,
    FEATURE_COLUMNS,
    FLAT_COLUMNS,
    OBJECT_ID,
    ORBIT_COLUMNS,
    STRING,
)

CATALOG = "catalog"
FEED = "feed"
LOOKUP = "lookup"

# Columns that locate an approach in the archive. Deduplication keeps the record that sorts last by them.
ARCHIVE_POSITION = (
    "fetched_at",
    "origin",
    "response_id",
    "date_key",
    "object_position",
    "approach_position",
)

_REQUESTED = "requested_id"


def flatten_approaches(scans: Mapping[str, DataFrame]) -> DataFrame:
    """Flatten each origin's scanned responses into one row per approach, with its archive position.

    Bodies are parsed once, without a shuffle. A response that is empty or flagged with `damage` yields
    a single row that is not well-formed.
    """
    origin = col("origin")
    array_type = ArrayType(OBJECT_SCHEMA)
    response_dfs = (
        scan_df.select(
            lit(name).alias("origin"),
            (col(OBJECT_ID) if name == LOOKUP else lit(None).cast("string")).alias(
                _REQUESTED
            ),
            *("response_id", "fetched_at", "http_status", "body", *DAMAGE_COLUMNS),
        )
        for name, scan_df in scans.items()
    )
    undated_objects = when(
        origin == LOOKUP, array(extract_body_field("", OBJECT_SCHEMA))
    ).otherwise(extract_body_field("near_earth_objects", array_type))
    by_date = when(
        origin == FEED,
        extract_body_field("near_earth_objects", MapType(STRING, array_type)),
    ).otherwise(create_map(lit(""), undated_objects))
    metadata_cols = ("origin", _REQUESTED, "response_id", "fetched_at", *DAMAGE_COLUMNS)
    entries_df = (
        parse_and_validate_responses(reduce(DataFrame.union, response_dfs))
        .select(*metadata_cols, explode_outer(by_date).alias("date_key", "objects"))
        .select(
            *metadata_cols,
            "date_key",
            posexplode_outer("objects").alias("object_position", ENTRY),
        )
    )
    return explode_approaches(
        entries_df, "approach_position", when(origin == FEED, col("date_key"))
    )


def get_current_feature_rows(df: DataFrame) -> DataFrame:
    """Return the latest storable feature row per approach, with `origin`, `response_id` and `n_copies`.

    Feed records take their orbit from the object's latest valid lookup. Records are repartitioned by object
    to co-locate repeated name, size and orbit values, which improves compression.
    """
    origin = col("origin")
    lookups_df = df.filter(
        (origin == LOOKUP) & isnull(DAMAGE) & (zeroifnull("approach_position") == 0)
    )
    orbit_history_df = lookups_df.select(
        col(_REQUESTED).alias(OBJECT_ID), "response_id", *ORBIT_COLUMNS
    )
    orbits_df = keep_last(orbit_history_df, [OBJECT_ID], ["response_id"]).drop(
        "response_id"
    )

    records_df = filter_well_formed(df).select(
        *ARCHIVE_POSITION, *FLAT_COLUMNS, lit(1).alias("n_copies")
    )
    is_hot_key = col(OBJECT_ID).isin(
        find_hot_keys(records_df.dropna(subset=OBJECT_ID), OBJECT_ID)
    )
    non_feed_df = _candidates(records_df.filter(origin != FEED), is_hot_key)
    # All feed records for an object get the same orbit, so they can be deduplicated before the join.
    feed_df = _candidates(
        records_df.filter(origin == FEED).drop(*ORBIT_COLUMNS), is_hot_key
    )
    # Force a sort-merge join: Spark can't estimate the size of files read inside tasks, and would
    # broadcast one side regardless of its size.
    enriched_feed_df = filter_storable_rows(
        attach_orbits(feed_df, orbits_df.hint("merge"), "inner")
    )
    latest_df = _keep_latest_copies(
        non_feed_df.unionByName(enriched_feed_df).repartition(OBJECT_ID)
    )
    return with_derived_features(latest_df).select(
        *FEATURE_COLUMNS, "origin", "response_id", "n_copies"
    )


def _candidates(df: DataFrame, is_hot_key: Column) -> DataFrame:
    """Return the storable records, deduplicating those with hot keys by approach to limit partition skew."""
    hot_df, other_df = map(
        filter_storable_rows, (df.filter(is_hot_key), df.filter(~is_hot_key))
    )
    return other_df.unionByName(_keep_latest_copies(hot_df))


def _keep_latest_copies(df: DataFrame) -> DataFrame:
    latest_df = keep_last(df, APPROACH_KEY, ARCHIVE_POSITION, total=F.sum("n_copies"))
    return latest_df.drop("n_copies").withColumnRenamed("total", "n_copies")
