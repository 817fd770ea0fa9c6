"""Feature store for the history, latest-per-object and predictions tables and their feature views."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass, replace
from datetime import date
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from flybyte.dates import ALL_DATES, DateRange
from flybyte.operators.features import with_derived_features
from flybyte.operators.history import latest_features
from flybyte.operators.performance import join_labels
from flybyte.schema import (
    APPROACH_DATE,
    APPROACH_KEY,
    FEATURE_SCHEMA,
    LABEL,
    OBJECT_ID,
    PREDICTION_SCHEMA,
)
from flybyte.sources.files import Location
from flybyte.store.bucketed_table import BucketedTable
from flybyte.store.daily_table import DailyTable
from flybyte.store.keyed_table import Batch, InitialLoader, TableSpec, superseded_paths
from flybyte.store.layered_table import LayeredTable
from flybyte.store.run_log import RunLog


@dataclass(frozen=True)
class FeatureView:
    """A view of a table that excludes its `labels` columns to prevent label leakage in batch reads."""

    name: str
    version: int
    table: str
    labels: tuple[str, ...] = ()


# Other jobs reference the tables and views by these names and versions.
HISTORY_SPEC = TableSpec(
    "asteroid_features", 2, FEATURE_SCHEMA, APPROACH_KEY, APPROACH_DATE
)
LATEST_SPEC = TableSpec(
    "asteroid_features_dedup",
    1,
    FEATURE_SCHEMA,
    (OBJECT_ID,),
    APPROACH_DATE,
    (APPROACH_DATE,),
)
PREDICTIONS_SPEC = TableSpec(
    "asteroid_predictions", 1, PREDICTION_SCHEMA, APPROACH_KEY, APPROACH_DATE
)

INFERENCE_VIEW = FeatureView("asteroid_features", 1, HISTORY_SPEC.name, (LABEL,))
TRAINING_VIEW = FeatureView("asteroid_training_dedup", 1, LATEST_SPEC.name, (LABEL,))
MONITORING_VIEW = FeatureView("asteroid_features_monitoring", 1, HISTORY_SPEC.name)
STANDARD_VIEWS = (INFERENCE_VIEW, TRAINING_VIEW, MONITORING_VIEW)
PREDICTIONS_VIEW = FeatureView(PREDICTIONS_SPEC.name, 1, PREDICTIONS_SPEC.name)

# Session config entry that maps each SQL view name to its store root, view version and table.
_PUBLISHED_VIEWS_KEY = "flybyte.publishedViews"


class FeatureStore:
    """Stores all job outputs except models under a shared root directory.

    `history` (flat rows) and `predictions` load existing data to seed those tables. Both tables use the
    same bucketing; `n_buckets` sets the bucket count for a new store.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        history: Callable[[], DataFrame] | None = None,
        predictions: Callable[[], DataFrame] | None = None,
        n_buckets: int | None = None,
    ) -> None:
        self.spark = spark
        self.root = Location(spark, root)
        self.runs = RunLog(self.root / "runs")
        self.quarantine = RunLog(self.root / "quarantine")
        self._tables = self.root / "tables"

        make_bucketed_table = partial(
            BucketedTable,
            self._tables,
            n_buckets=n_buckets,
            on_change=self._refresh_views,
        )
        self.history = make_bucketed_table(
            HISTORY_SPEC, initial=_make_initial_loader(history, with_derived_features)
        )
        self.latest = LayeredTable(
            self._tables, LATEST_SPEC, self._latest_rows, on_change=self._refresh_views
        )
        self.predictions = make_bucketed_table(
            PREDICTIONS_SPEC, initial=_make_initial_loader(predictions)
        )
        self._own = {
            table.spec.name: table
            for table in (self.history, self.latest, self.predictions)
        }

    def table(self, spec: TableSpec) -> DailyTable | LayeredTable:
        """Return the keyed table for `spec`. Except for the three built-in tables, the key determines the layout."""
        if spec in (HISTORY_SPEC, LATEST_SPEC, PREDICTIONS_SPEC):
            return self._own[spec.name]
        return (DailyTable if spec.is_keyed_by_time else LayeredTable)(
            self._tables, spec
        )

    def superseded_paths(self) -> list[str]:
        """List the files and directories no table references anymore, for a retention job to delete."""
        return superseded_paths(self._tables)

    def add_features(self, rows: DataFrame | Batch) -> int:
        """Upsert feature rows, one per approach, into both feature tables and return the row count.

        An earlier approach never replaces an object's later one. Both writes are idempotent, so
        rerunning an interrupted job completes them.
        """
        batch = Batch.of(rows, HISTORY_SPEC)
        n_rows = self.history.upsert(batch)
        if n_rows and self.latest.exists():
            self.latest.upsert(batch)
        elif n_rows:
            self.latest.create()
        return n_rows

    def add_predictions(self, rows: DataFrame | Batch) -> int:
        """Upsert the prediction columns present in `rows`. Rescoring an approach replaces its row."""
        batch = Batch.of(rows, PREDICTIONS_SPEC)
        return self.predictions.upsert(
            replace(batch, rows=batch.rows.to(PREDICTION_SCHEMA))
        )

    def labelled_predictions(self, dates: DateRange = ALL_DATES) -> DataFrame:
        """Join predictions to their current labels. The join needs no shuffle once both tables are written."""
        return join_labels(
            self.predictions.read_for_join(dates), self.history.read_for_join(dates)
        )

    def rebucket(self, n_buckets: int) -> None:
        """Rewrite history and predictions into `n_buckets` buckets without changing their rows.

        If interrupted between the two tables, their join shuffles until the next predictions write
        finishes the rebucketing.
        """
        self.history.rebucket(n_buckets)
        self.predictions.rebucket(n_buckets)

    def grow_buckets(self) -> None:
        """Double the bucket count until it fits the larger table, to keep join task sizes bounded."""
        if existing_tables := [
            table for table in (self.history, self.predictions) if table.exists()
        ]:
            self.rebucket(max(table.fitting_buckets() for table in existing_tables))

    def create_view(self, view: FeatureView) -> FeatureView:
        """Save a view definition for later jobs, and create its table if it does not exist."""
        self._own[view.table].create()
        definition_file = self._definition(view.name, view.version)
        if not definition_file.exists():
            definition_file.create_json(asdict(view))
        elif self.view(view.name, view.version) != view:
            raise ValueError(
                f"view {view.name} v{view.version} exists with another definition"
            )
        return view

    def view(self, name: str, version: int = 1) -> FeatureView:
        """Load the definition of an existing view."""
        definition_file = self._definition(name, version)
        if not definition_file.exists():
            raise LookupError(f"there is no view {name} v{version}")
        definition = definition_file.read_json()
        return FeatureView(
            name, version, definition["table"], tuple(definition["labels"])
        )

    def read_view(
        self,
        view: FeatureView,
        start: date | str | None = None,
        end: date | str | None = None,
    ) -> DataFrame:
        """Read a view from `start` (inclusive) to `end` (exclusive). Both bounds are optional."""
        return (
            self._own[view.table]
            .read(DateRange.half_open(start, end))
            .drop(*view.labels)
        )

    def publish_view(self, view: FeatureView) -> None:
        """Create a view and register it as a SQL temp view in this session.

        The temp view is refreshed after each write in this session. Republish it to see writes from other sessions.
        """
        self._register(self.create_view(view))
        published = self._published() | {
            view.name: [self.root.qualified(), view.version, view.table]
        }
        self.spark.conf.set(_PUBLISHED_VIEWS_KEY, json.dumps(published))

    def _published(self) -> dict[str, list]:
        return json.loads(self.spark.conf.get(_PUBLISHED_VIEWS_KEY, "{}"))

    def _register(self, view: FeatureView) -> None:
        self._own[view.table].read_for_join().drop(
            *view.labels
        ).createOrReplaceTempView(view.name)

    def _refresh_views(self, changed_spec: TableSpec) -> None:
        for name, (root, version, table) in self._published().items():
            if table == changed_spec.name and root == self.root.qualified():
                self._register(self.view(name, version))

    def _latest_rows(self, dates: DateRange) -> DataFrame:
        """Return the latest features per object, reading history from the start of `dates`.

        Only the lower bound is applied, because an approach after the range can supersede one inside it.
        """
        return latest_features(self.history.read(DateRange(first=dates.first)))

    def _definition(self, name: str, version: int) -> Location:
        return self.root / "views" / f"{name}_v{version}.json"


def _make_initial_loader(
    read: Callable[[], DataFrame] | None,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> InitialLoader | None:
    """Build a loader that opens existing data lazily and only once. Date filtering relies on predicate pushdown."""
    if read is None:
        return None
    load_once = cache(lambda: transform(read()))
    return lambda _: load_once()
