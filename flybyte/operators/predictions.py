"""Summaries and rankings of prediction rows."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    datediff,
    desc,
    inline,
    lag,
    lit,
    max_by,
    min_by,
    rint,
    row_number,
    stddev_samp,
    struct,
    when,
    zeroifnull,
)

from flybyte.dates import DateRange
from flybyte.functions.values import nan_to_null, ratio_or_zero
from flybyte.operators.keyed import skew_aware_join
from flybyte.operators.ordered import with_running_totals
from flybyte.schema import (
    APPROACH_DATE,
    FIRST_OBSERVED,
    OBJECT_ID,
    PREDICTED,
    PROBABILITY,
    SOURCE_KNOWN,
    SOURCE_NEW,
)

# Candidate probability and class column names for `prediction_profile`, in order of preference.
PROBABILITY_NAMES = ("pred_proba", PROBABILITY, "score")
CLASS_NAMES = ("pred_label", "prediction", "hazardous", PREDICTED)


def tag_source(df: DataFrame, cutoff: date | None) -> DataFrame:
    """Tag objects first observed after the model's cutoff as new, and all others as known."""
    first_observed = col(FIRST_OBSERVED) if FIRST_OBSERVED in df.columns else lit(None)
    is_new = first_observed > lit(cutoff).cast("date")
    return df.withColumn("source", when(is_new, SOURCE_NEW).otherwise(SOURCE_KNOWN))


def scoring_summary(predictions_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `scoring_counts` per group."""
    return predictions_df.groupBy(*by).agg(*scoring_counts())


def scoring_counts() -> tuple[Column, ...]:
    """Return aggregates that count predictions: total, new, known, hazardous, and both new and hazardous."""
    return (
        count("*").alias("total"),
        count_if(_is_new()).alias("n_new"),
        count_if(~_is_new()).alias("n_known"),
        count_if(_is_hazardous()).alias("n_hazardous"),
        count_if(_is_new() & _is_hazardous()).alias("n_new_hazardous"),
    )


def prediction_profile(predictions_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the count, probability mean and standard deviation, and hazardous fraction (0 to 1) per group.

    A missing probability or class column is treated as all zeros. Supports streaming DataFrames.
    """

    def resolve_column(candidates: Sequence[str]) -> Column:
        return next(
            (col(name) for name in candidates if name in predictions_df.columns),
            lit(0.0),
        )

    probability = nan_to_null(resolve_column(PROBABILITY_NAMES))
    n_hazardous = count_if(resolve_column(CLASS_NAMES) == 1)
    return predictions_df.groupBy(*by).agg(
        count("*").alias("n_predictions"),
        zeroifnull(avg(probability)).alias("mean_proba"),
        stddev_samp(probability).alias("std_proba"),
        ratio_or_zero(n_hazardous, count("*")).alias("pct_hazardous"),
    )


def history_days() -> Column:
    """Return an aggregate for the days from the first to the last approach, inclusive, or 0 if there are none."""
    return zeroifnull(datediff(F.max(APPROACH_DATE), F.min(APPROACH_DATE)) + 1)


def range_statistics(
    predictions_df: DataFrame, ranges: Mapping[str, DateRange]
) -> DataFrame:
    """Compute summary statistics per named date range, plus the overall date span, in one scan."""

    def build_range_stats(preset: str, date_range: DateRange) -> Column:
        in_range = date_range.contains(APPROACH_DATE)
        return struct(
            lit(preset).alias("preset"),
            count_if(in_range).alias("total"),
            count_if(in_range & _is_hazardous()).alias("hazardous"),
            count_if(in_range & ~_is_hazardous()).alias("safe"),
            count_if(in_range & _is_new()).alias("predicted"),
            zeroifnull(avg(when(in_range, col(PROBABILITY)))).alias("avg_prob"),
        )

    range_stats = array(
        *(
            build_range_stats(preset, date_range)
            for preset, date_range in ranges.items()
        )
    )
    totals_df = predictions_df.agg(
        range_stats.alias("lines"), history_days().alias("history_days")
    )
    return totals_df.select(inline("lines"), "history_days")


def rank_predictions_by_risk(predictions_df: DataFrame) -> DataFrame:
    """Rank all predictions by descending probability and format them for display. Ties share a rank."""
    score_counts_df = predictions_df.groupBy(PROBABILITY).count()
    ranks_df = with_running_totals(
        score_counts_df, desc(PROBABILITY), ["count"]
    ).select(PROBABILITY, (col("count_before") + 1).alias("risk_rank"))
    percent = col(PROBABILITY) * 100
    return (
        skew_aware_join(predictions_df, ranks_df, PROBABILITY)
        .select(
            "risk_rank",
            col("name").alias("asteroid"),
            col(APPROACH_DATE).alias("close_approach"),
            col(FIRST_OBSERVED).alias("discovered"),
            when(_is_hazardous(), "Hazardous").otherwise("Safe").alias("status"),
            (rint(percent * 100) / 100).alias("hazard_pct"),
            "source",
            col(OBJECT_ID).alias("id"),
        )
        .orderBy("risk_rank", "id", "close_approach")
    )


def get_daily_top_hazards(predictions_df: DataFrame, n: int = 10) -> DataFrame:
    """Return each day's top `n` approaches by hazard probability, numbered by `day_rank`.

    Spark applies the rank limit in every task before the shuffle, so high-volume days do not cause skew.
    """
    day_window = Window.partitionBy(APPROACH_DATE).orderBy(desc(PROBABILITY), OBJECT_ID)
    ranked_df = predictions_df.withColumn("day_rank", row_number().over(day_window))
    return ranked_df.filter(col("day_rank") <= n)


def summarize_object_risk(predictions_df: DataFrame) -> DataFrame:
    """Summarize each object's peak and latest predictions, and how often its predicted class changed."""
    # An object has at most one prediction per day, which bounds the window partition size.
    object_window = Window.partitionBy(OBJECT_ID).orderBy(APPROACH_DATE)
    return (
        predictions_df.withColumn(
            "flipped", col(PREDICTED) != lag(PREDICTED).over(object_window)
        )
        .groupBy(OBJECT_ID)
        .agg(
            max_by("name", APPROACH_DATE).alias("name"),
            count("*").alias("n_predictions"),
            count_if(_is_hazardous()).alias("n_hazardous"),
            F.max(PROBABILITY).alias("peak_probability"),
            min_by(APPROACH_DATE, struct(-col(PROBABILITY), APPROACH_DATE)).alias(
                "peak_date"
            ),
            F.max(APPROACH_DATE).alias("last_date"),
            max_by(PROBABILITY, APPROACH_DATE).alias("last_probability"),
            max_by("model_version", APPROACH_DATE).alias("last_version"),
            count_if("flipped").alias("n_flips"),
        )
    )


def _is_new() -> Column:
    return col("source").eqNullSafe(SOURCE_NEW)


def _is_hazardous() -> Column:
    return col(PREDICTED) == 1
