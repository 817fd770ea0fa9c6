"""Jobs that archive raw responses as individual files and rebuild the feature store from that archive."""

from dataclasses import dataclass

from flybyte.operators import archive
from flybyte.operators.entries import filter_well_formed
from flybyte.operators.responses import DAMAGE_COLUMNS
from flybyte.plans.ingest import IngestResult, merge_batch, quarantine_invalid_dates
from flybyte.plans.rejects import quarantine_corrupt_records
from flybyte.sources.documents import land_documents
from flybyte.sources.scratch import materialize
from flybyte.sources.tables import CATALOG, DOCUMENTS, FEED, LOOKUPS, InputTables
from flybyte.store.feature_store import FeatureStore

ORIGIN_TABLES = {archive.CATALOG: CATALOG, archive.FEED: FEED, archive.LOOKUP: LOOKUPS}


@dataclass(frozen=True)
class RebuildResult:
    """The ingest result of a rebuild and the number of quarantined files by reason."""

    stored: IngestResult
    damaged_files: dict[str, int]


def write_archive(tables: InputTables, folder: str) -> None:
    """Add every successful API response to an archive that any job can use as its input folder."""
    for table in filter(tables.has, ORIGIN_TABLES.values()):
        land_documents(tables.read(table), f"{folder}/{table}.{DOCUMENTS}")


def rebuild_store(
    store: FeatureStore, folder: str, strict: bool = False
) -> RebuildResult:
    """Ingest every approach from the archive's usable files, reading each file once.

    Includes superseded responses and pages past the end of the catalogue. Corrupt files are quarantined.
    """
    tables = InputTables(store.spark, folder)
    scans = {
        origin: tables.scan(table)
        for origin, table in ORIGIN_TABLES.items()
        if tables.has(table)
    }
    if not scans:
        raise FileNotFoundError(f"there is no archive of responses in {folder}")
    approaches_df = materialize(archive.flatten_approaches(scans))
    corrupt_counts = quarantine_corrupt_records(store, approaches_df, "archive")
    quarantine_invalid_dates(
        store,
        filter_well_formed(approaches_df).drop(*DAMAGE_COLUMNS),
        "archive",
        strict,
    )
    return RebuildResult(
        merge_batch(
            archive.get_current_feature_rows(approaches_df), store.add_features
        ),
        corrupt_counts,
    )
