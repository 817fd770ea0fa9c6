"""Single entry point to the input tables, feature store and model registry."""

from collections.abc import Callable
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from flybyte.sources import tables
from flybyte.sources.scratch import new_scratch_path
from flybyte.store.feature_store import FeatureStore
from flybyte.store.registry import ModelRegistry


class Workspace:
    """A feature store and model registry under `root`, seeded from any existing input tables.

    The input directory is never modified. If `root` is omitted, output goes to a new scratch directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        root: str | None = None,
        n_buckets: int | None = None,
    ) -> None:
        self.spark = spark
        self.tables = tables.InputTables(spark, data_dir)
        self.root = root or new_scratch_path(spark, "workspace")
        self._n_buckets = n_buckets

    @cached_property
    def store(self) -> FeatureStore:
        """The feature store."""
        history_loader = self._adopt(tables.HISTORY)
        predictions_loader = self._adopt(tables.PREDICTIONS)
        return FeatureStore(
            self.spark, self.root, history_loader, predictions_loader, self._n_buckets
        )

    @cached_property
    def registry(self) -> ModelRegistry:
        """The model registry."""
        models_loader = self._adopt(tables.MODELS)
        nodes_loader = self._adopt(tables.NODES)
        return ModelRegistry(self.spark, self.root, models_loader, nodes_loader)

    def blank_store(self) -> FeatureStore:
        """Return a feature store that is not seeded from the input tables."""
        return FeatureStore(self.spark, self.root, n_buckets=self._n_buckets)

    def _adopt(self, table: str) -> Callable[[], DataFrame] | None:
        return partial(self.tables.read, table) if self.tables.has(table) else None
