"""Parse lookup responses (one object and its orbit each) and join the orbits to other datasets."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, explode, lit, struct

from flybyte.functions.objects import OBJECT_SCHEMA, ORBIT_SCHEMA, orbit_columns
from flybyte.functions.values import nan_to_null
from flybyte.operators.entries import (
    ENTRY,
    explode_approaches,
    keep_latest_responses,
    filter_well_formed,
    with_flat_columns,
)
from flybyte.operators.features import (
    enforce_types,
    build_feature_rows,
    filter_storable_rows,
    with_derived_features,
)
from flybyte.operators.feed import FEED_POSITION, feed_ids
from flybyte.operators.keyed import keep_last, skew_aware_join
from flybyte.operators.ordered import with_previous
from flybyte.operators.responses import (
    DOCUMENT,
    extract_body_field,
    parse_usable_responses,
    parse_responses,
)
from flybyte.schema import (
    FEATURE_COLUMNS,
    FLAT_COLUMNS,
    LABEL,
    OBJECT_ID,
    ORBIT_COLUMNS,
)

LOOKUP_ID = "lookup_response_id"

# Object-level columns. A revision to these applies to all of the object's approaches.
OBJECT_COLUMNS = (
    "est_diameter_min_km",
    "est_diameter_max_km",
    "absolute_magnitude_h",
    "is_sentry_object",
    LABEL,
    *ORBIT_COLUMNS,
)

_REQUESTED = "requested_id"


def flatten_lookups(lookups: DataFrame) -> DataFrame:
    """Flatten each requested object's latest usable lookup into one row per approach."""
    approaches_df = explode_approaches(_parse_lookup_objects(lookups), "list_position")
    return keep_latest_responses(approaches_df, _REQUESTED).drop(_REQUESTED)


def usable_orbits(lookups: DataFrame) -> DataFrame:
    """Return the orbit columns, ID and fetch time of every usable lookup."""
    return _extract_orbits(parse_usable_responses(lookups))


def latest_orbits(lookups: DataFrame) -> DataFrame:
    """Return the orbit from each object's latest lookup. A failed lookup yields nulls, not a stale orbit."""
    return keep_last(
        _extract_orbits(parse_responses(lookups.drop("fetched_at"))),
        [OBJECT_ID],
        [LOOKUP_ID],
    )


def attach_orbits(df: DataFrame, orbits_df: DataFrame, how: str = "left") -> DataFrame:
    """Replace the orbit columns by joining `orbits_df` on object ID. Unmatched rows lose their old values."""
    return skew_aware_join(df.drop(*ORBIT_COLUMNS), orbits_df, OBJECT_ID, how)


def orbits_for_feed_objects(feed_df: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return the mention count and latest lookup orbit for each object ID in the feed."""
    mention_counts_df = (
        feed_ids(feed_df).groupBy(OBJECT_ID).agg(count("*").alias("n_mentions"))
    )
    return enforce_types(
        mention_counts_df.join(latest_orbits(lookups), OBJECT_ID, "left")
    )


def orbits_as_of_fetch(feed_df: DataFrame, lookups: DataFrame) -> DataFrame:
    """As-of join each feed object to the latest usable orbit fetched at or before the feed's fetch time.

    The inputs are unioned into one timeline per object, so cost scales with the sum of their sizes, not the product.
    """
    mentions_df = feed_ids(feed_df, "fetched_at").withColumn("is_mention", lit(True))
    orbits_df = enforce_types(usable_orbits(lookups)).select(
        OBJECT_ID,
        "fetched_at",
        lit(False).alias("is_mention"),
        col(LOOKUP_ID).alias("response_id"),
        struct(LOOKUP_ID, *ORBIT_COLUMNS).alias("orbit"),
    )
    timeline_df = mentions_df.unionByName(
        orbits_df.distinct(), allowMissingColumns=True
    )
    order_cols = ["fetched_at", "is_mention", "response_id"]
    return (
        with_previous(timeline_df, [OBJECT_ID], order_cols, col("orbit"), "known")
        .filter("is_mention")
        .select(*FEED_POSITION, OBJECT_ID, "known.*")
    )


def backfill_missing_orbits(parsed_df: DataFrame, lookups: DataFrame) -> DataFrame:
    """Backfill rows missing a MOID from the latest orbit that has one, and return those now storable."""
    has_moid = nan_to_null("moid_au").isNotNull()
    candidates_df = usable_orbits(lookups).filter(has_moid).drop("fetched_at")
    missing_moid_df = (
        parsed_df.filter(~has_moid).drop("landed_at", *ORBIT_COLUMNS).distinct()
    )
    backfilled_df = attach_orbits(
        missing_moid_df, keep_last(candidates_df, [OBJECT_ID], [LOOKUP_ID]), "inner"
    )
    return build_feature_rows(backfilled_df).select(
        "ingest_seq", LOOKUP_ID, *FEATURE_COLUMNS
    )


def revised_rows(history_df: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return feature rows changed by their object's latest complete lookup, with its ID and `old_label`."""
    objects_df = filter_well_formed(
        with_flat_columns(_parse_lookup_objects(lookups))
    ).select(
        col(_REQUESTED).alias(OBJECT_ID),
        col("response_id").alias(LOOKUP_ID),
        *OBJECT_COLUMNS
    )
    revisions_df = keep_last(filter_storable_rows(objects_df), [OBJECT_ID], [LOOKUP_ID])
    unchanged_cols = (name for name in FLAT_COLUMNS if name not in OBJECT_COLUMNS)
    stored_df = history_df.select(
        *unchanged_cols, struct(*OBJECT_COLUMNS).alias("stored")
    )
    has_changed = struct(*OBJECT_COLUMNS) != col("stored")
    changed_df = skew_aware_join(stored_df, revisions_df, OBJECT_ID, "inner").filter(
        has_changed
    )
    old_label = col("stored")[LABEL].alias("old_label")
    return with_derived_features(changed_df).select(
        *FEATURE_COLUMNS, LOOKUP_ID, old_label
    )


def _parse_lookup_objects(lookups: DataFrame) -> DataFrame:
    """Parse each usable lookup's object. As in `parse_responses`, a generator avoids re-evaluating it per use."""
    entry = explode(array(extract_body_field("", OBJECT_SCHEMA))).alias(ENTRY)
    return parse_usable_responses(lookups).select(
        col(OBJECT_ID).alias(_REQUESTED), "response_id", entry
    )


def _extract_orbits(parsed_df: DataFrame) -> DataFrame:
    return (
        parsed_df.withColumn("block", extract_body_field("orbital_data", ORBIT_SCHEMA))
        .withColumns(orbit_columns(col("block")))
        .withColumnRenamed("response_id", LOOKUP_ID)
        .drop("block", "http_status", DOCUMENT)
    )
