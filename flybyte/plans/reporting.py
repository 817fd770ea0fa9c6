"""Dashboard reports: summary metrics and ranked predictions for a date range."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from flybyte.dates import ALL_DATES, DateRange, last_days, single_day
from flybyte.operators.predictions import range_statistics, rank_predictions_by_risk
from flybyte.store.feature_store import FeatureStore
from flybyte.store.registry import ModelRegistry

# Display placeholders for a missing model and an unknown training cutoff.
NO_MODEL = "—"
NO_CUTOFF = "unknown"

# Named date range presets, each a function of the run date.
PRESETS = {
    "today": single_day,
    "last_7_days": last_days,
    "all_history": lambda _: ALL_DATES,
}


def resolve_preset_ranges(run_date: date) -> dict[str, DateRange]:
    """Return the date range of each preset for the given run date."""
    return {name: range_fn(run_date) for name, range_fn in PRESETS.items()}


def build_dashboard(
    store: FeatureStore, registry: ModelRegistry, date_ranges: Mapping[str, DateRange]
) -> DataFrame:
    """Return prediction counts, mean probability, champion model and days of history for each named range."""
    champion = registry.champion()
    model_name = f"v{champion.version}" if champion else NO_MODEL
    stats_df = range_statistics(store.predictions.read(), date_ranges)
    return stats_df.select(
        *stats_df.drop("history_days").columns,
        when(col("total") > 0, model_name).otherwise(NO_MODEL).alias("model"),
        lit(str(registry.champion_cutoff() or NO_CUTOFF)).alias("training_cutoff"),
        "history_days",
    )


def leaderboard(store: FeatureStore, date_range: DateRange = ALL_DATES) -> DataFrame:
    """Return the predictions in a date range, ranked by risk."""
    return rank_predictions_by_risk(store.predictions.read(date_range))
