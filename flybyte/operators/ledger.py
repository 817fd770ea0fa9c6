"""Reconciliation counts for all objects received from the feed, by fetch date."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnull, lit, when

from flybyte.functions.values import utc_date
from flybyte.operators.calendar import RUN_DATE
from flybyte.operators.entries import WELL_FORMED
from flybyte.operators.features import enforce_types
from flybyte.operators.feed import FEED_POSITION, feed_entries, intake_counts
from flybyte.operators.keyed import skew_aware_join
from flybyte.operators.orbits import latest_orbits
from flybyte.schema import (
    APPROACH_DATE,
    APPROACH_KEY,
    DATE,
    LABEL,
    LONG,
    OBJECT_ID,
    struct_type,
)

_INTAKE = ("objects_received", "rows_parsed", "hazardous_rows")
_REJECTION_COUNTS = ("n_malformed", "n_no_orbit", "n_incomplete", "n_bad_date")
_COUNTS = (
    *_INTAKE,
    *_REJECTION_COUNTS,
    "n_repeated",
    "n_replaced",
    "n_inserted",
    "history_rows",
)

LEDGER_ROWS = struct_type(run_date=DATE, **dict.fromkeys(_COUNTS, LONG))


def feed_ledger(
    feed_df: DataFrame, lookups_df: DataFrame, history_df: DataFrame
) -> DataFrame:
    """Report intake, rejections by reason and history growth for each UTC day with a usable response.

    Each object is counted once, in the first matching category: a rejection reason, a same-day duplicate
    of an approach, an update to an existing approach, or an insert of a new one.
    """
    is_incomplete = isnull("est_diameter_min_km") | isnull("absolute_magnitude_h")
    group_columns = [RUN_DATE, *APPROACH_KEY, WELL_FORMED, "is_incomplete"]
    entry_counts_df = (
        enforce_types(feed_entries(feed_df, "fetched_at"))
        .withColumns({RUN_DATE: utc_date("fetched_at"), "is_incomplete": is_incomplete})
        .select(*group_columns, *FEED_POSITION, LABEL)
        .distinct()
        .groupBy(*group_columns)
        .agg(*intake_counts())
    )
    n_received = col("objects_received")
    is_accepted = isnull("loss")
    # An approach has at most a few rows per run date, which bounds the window partition size.
    first_accepted_date = F.min(when(is_accepted, col(RUN_DATE))).over(
        Window.partitionBy(*APPROACH_KEY)
    )
    daily_counts_df = (
        skew_aware_join(
            entry_counts_df,
            latest_orbits(lookups_df).select(OBJECT_ID, "moid_au"),
            OBJECT_ID,
        )
        .withColumn("loss", _rejection_category())
        .join(
            history_df.select(*APPROACH_KEY, lit(True).alias("is_stored")),
            list(APPROACH_KEY),
            "left",
        )
        .withColumn(
            "is_new", isnull("is_stored") & (col(RUN_DATE) == first_accepted_date)
        )
        .groupBy(RUN_DATE)
        .agg(
            *(F.sum(name).alias(name) for name in _INTAKE),
            *(
                F.sum(when(col("loss") == name, n_received).otherwise(0)).alias(name)
                for name in _REJECTION_COUNTS
            ),
            F.sum(when(is_accepted, n_received - 1).otherwise(0)).alias("n_repeated"),
            count_if(is_accepted & ~col("is_new")).alias("n_replaced"),
            count_if(is_accepted & col("is_new")).alias("n_inserted"),
        )
    )
    cumulative_inserts = F.sum("n_inserted").over(Window.orderBy(RUN_DATE))
    return daily_counts_df.withColumn(
        "history_rows", history_df.count() + cumulative_inserts
    )


def _rejection_category() -> Column:
    """Return the name of the first rejection count that applies to an entry, or null if it can be stored."""
    conditions = (
        ~col(WELL_FORMED),
        isnull("moid_au"),
        col("is_incomplete"),
        isnull(APPROACH_DATE),
    )
    return coalesce(*map(when, conditions, _REJECTION_COUNTS))
