"""Queries that derive feature rows, load them into the store and read them back."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from flybyte.dates import drift_baseline_window
from flybyte.operators import features, history
from flybyte.operators.catalog import PAGE, describe_pages
from flybyte.plans import ingest
from flybyte.plans.archive import rebuild_store, write_archive
from flybyte.plans.audit import audit_store
from flybyte.plans.views import create_views
from flybyte.queries import RUN_DATE
from flybyte.schema import APPROACH_KEY, FEATURE_COLUMNS
from flybyte.sources.scratch import new_scratch_path
from flybyte.sources.tables import InputTables
from flybyte.store.feature_store import INFERENCE_VIEW
from flybyte.store.workspace import Workspace

START_OF_RUN_MONTH = datetime(RUN_DATE.year, RUN_DATE.month, 1, tzinfo=UTC)


def derive_features(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Cast the storable parsed rows and add derived features. Rows with invalid dates are quarantined."""
    workspace = Workspace(spark, data_dir)
    ingest.quarantine_invalid_dates(
        workspace.store, workspace.tables.parsed, "parsed", strict
    )
    return features.build_feature_rows(workspace.tables.parsed.drop("landed_at"))


def row_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the parsed rows that violate each completeness or type rule."""
    return features.validation_report(InputTables(spark, data_dir).parsed)


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model features and label from each object's latest approach."""
    return features.feature_matrix(
        history.latest_features(InputTables(spark, data_dir).history)
    )


def history_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = START_OF_RUN_MONTH
) -> DataFrame:
    """Return a point-in-time snapshot of the feature rows in the parsed log, to reproduce an earlier run."""
    return history.history_as_of(InputTables(spark, data_dir).parsed, as_of)


def upsert_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the inserts and updates that upserting the parsed log would make to the history table."""
    tables = InputTables(spark, data_dir)
    return history.change_report(tables.parsed, tables.history)


def label_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every change to an object's hazard label in the parsed log."""
    return history.label_revisions(InputTables(spark, data_dir).parsed)


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the versioned history table from the existing flat rows and return a full table scan."""
    table = Workspace(spark, data_dir).store.history
    table.create()
    return table.read()


def history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the parsed log into the history table and return the table."""
    workspace = Workspace(spark, data_dir)
    workspace.store.history.upsert(history.latest_per_approach(workspace.tables.parsed))
    return workspace.store.history.read()


def latest_per_object(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the parsed log into the latest-per-object table and return the table."""
    workspace = Workspace(spark, data_dir)
    ingest.merge_batch(
        history.latest_per_approach(workspace.tables.parsed),
        workspace.store.latest.upsert,
    )
    return workspace.store.latest.read()


def daily_feed_ingest(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the daily ingest and return the history table."""
    workspace = Workspace(spark, data_dir)
    ingest.ingest_day(
        workspace.store, workspace.tables.feed, workspace.tables.lookups, run_date
    )
    return workspace.store.history.read()


def weekly_feed_ingest(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    start: date | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run the weekly ingest and return the latest-per-object table."""
    workspace = Workspace(spark, data_dir)
    ingest.ingest_week(
        workspace.store,
        workspace.tables.feed,
        workspace.tables.lookups,
        run_date,
        start,
        strict,
    )
    return workspace.store.latest.read()


def feed_catchup_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all landed feed responses and return the upserted rows, flagging those whose key already existed."""
    workspace = Workspace(spark, data_dir)
    upserted_df = ingest.ingest_feed(
        workspace.store, workspace.tables.feed, workspace.tables.lookups
    ).batch
    existing_keys_df = workspace.tables.history.select(
        *APPROACH_KEY, lit(True).alias("known")
    )
    return upserted_df.join(existing_keys_df, list(APPROACH_KEY), "left").select(
        *FEATURE_COLUMNS,
        "response_id",
        col("known").isNotNull().alias("replaces_stored")
    )


def catalog_backfill(
    spark: SparkSession,
    data_dir: str,
    start_page: int = 0,
    max_pages: int | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run the catalog backfill and return the history table."""
    workspace = Workspace(spark, data_dir)
    ingest.backfill_catalog(
        workspace.store, workspace.tables.catalog, start_page, max_pages, strict
    )
    return workspace.store.history.read()


def catalog_backfill_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a catalog backfill halfway, resume it, and return the latest-per-object table."""
    initial_workspace = Workspace(spark, data_dir)
    catalog = initial_workspace.tables.catalog
    last_page = describe_pages(catalog).agg(F.max(PAGE)).first()[0] or 0
    n_initial_pages = max(last_page, 0) // 2 + 1
    ingest.backfill_catalog(initial_workspace.store, catalog, max_pages=n_initial_pages)

    resumed_workspace = Workspace(spark, data_dir, initial_workspace.root)
    ingest.backfill_catalog(
        resumed_workspace.store, catalog, start_page=n_initial_pages
    )
    return resumed_workspace.store.latest.read()


def revision_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply revisions from the lookups to both feature tables and return the changed rows."""
    workspace = Workspace(spark, data_dir)
    return ingest.refresh_revisions(workspace.store, workspace.tables.lookups).batch


def feed_ingest_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the number of objects received, dropped (by reason) and stored for each daily fetch."""
    workspace = Workspace(spark, data_dir)
    return ingest.record_ledger(
        workspace.store,
        workspace.tables.feed,
        workspace.tables.lookups,
        workspace.tables.history,
    )


def archive_rebuild_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive each response as a file, rebuild an empty store from the archive alone, and return the loaded rows."""
    workspace = Workspace(spark, data_dir)
    archive_dir = new_scratch_path(spark, "archive")
    write_archive(workspace.tables, archive_dir)
    return rebuild_store(workspace.blank_store(), archive_dir).stored.batch


def sql_store_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three tables, register their views in Spark SQL, and reconcile them by date."""
    return audit_store(Workspace(spark, data_dir).store)


def feature_views_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the inference, training and monitoring views and return a summary of each."""
    return create_views(Workspace(spark, data_dir).store)


def view_batch_read(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Read the 97-day monitoring lookback window from the inference view, which excludes the label."""
    store = Workspace(spark, data_dir).store
    return store.read_view(
        store.create_view(INFERENCE_VIEW),
        drift_baseline_window(run_date).first,
        run_date,
    )
