"""Registry of trained models and the current champion. Its size scales with training runs, not data volume."""

from __future__ import annotations

import logging
import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import UTC, date, datetime
from functools import cached_property, reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit

from flybyte.dates import parse_date
from flybyte.errors import MissingModelError
from flybyte.functions.trees import Ensemble
from flybyte.ml.nodes import MAX_LOADED_NODES, build_ensemble, collect_nodes
from flybyte.schema import MODEL_FEATURES, NODE_SCHEMA
from flybyte.sources.files import Location, NumberedFiles

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModelRecord:
    """Metadata for a registered model. `features` lists its input columns, all of type double."""

    version: str
    run_id: str
    training_cutoff: date | None
    params: Mapping[str, float]
    metrics: Mapping[str, float | None]
    base_margin: float
    features: tuple[str, ...] = MODEL_FEATURES


@dataclass(frozen=True)
class Model:
    """A registered model with its trees loaded."""

    record: ModelRecord
    ensemble: Ensemble


class ModelRegistry:
    """Stores one directory per model version and a promotion log whose last entry identifies the champion.

    `models` and `nodes` load existing registry tables that this registry extends. Supports a single writer.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        models: Callable[[], DataFrame] | None = None,
        nodes: Callable[[], DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self._versions = Location(spark, root) / "models"
        self._promotions = NumberedFiles(Location(spark, root) / "promotions")
        self._adopted_models = models
        self._adopted_nodes = nodes
        self._loaded: dict[str, Model] = {}

    def records(self) -> list[ModelRecord]:
        """List all registered models, sorted numerically by version."""
        external_records = [_row_to_model_record(row) for row in self._adopted_rows]
        managed_records = [
            self._own_record(name)
            for name in self._versions.names()
            if name.endswith(".json")
        ]
        return sorted(
            external_records + managed_records, key=lambda record: int(record.version)
        )

    def champion(self) -> ModelRecord | None:
        """Return the champion (the serving model), or None if there is none."""
        if promotion := self._promotions.last_entry():
            version = promotion["version"]
        else:
            version = next(
                (row.model_version for row in self._adopted_rows if row.is_champion),
                None,
            )
        return next(
            (record for record in self.records() if record.version == version), None
        )

    def champion_cutoff(self) -> date | None:
        """Return the champion's training cutoff (last eligible discovery date), or None if unavailable."""
        champion = self.champion()
        return champion.training_cutoff if champion else None

    def require_champion(self) -> ModelRecord:
        """Return the champion, or raise `MissingModelError` if there is none."""
        if champion := self.champion():
            return champion
        raise MissingModelError("the registry has no champion")

    def newest_challenger(self) -> ModelRecord:
        """Return the highest non-champion version, or raise `MissingModelError` if there is none."""
        champion = self.champion()
        if challengers := [record for record in self.records() if record != champion]:
            return challengers[-1]
        raise MissingModelError("the registry has no challenger")

    def load(self, records: Sequence[ModelRecord]) -> list[Model]:
        """Load the models for `records`. Loaded models are cached per registry instance."""
        if uncached := [
            record for record in records if record.version not in self._loaded
        ]:
            self._loaded |= {
                model.record.version: model for model in self._read(uncached)
            }
        return [self._loaded[record.version] for record in records]

    def load_champion(self) -> Model:
        """Load the champion model."""
        return self.load([self.require_champion()])[0]

    def load_version(self, version: str) -> Model:
        """Load a model by version, or raise `MissingModelError` if it is not registered."""
        if matches := [
            record for record in self.records() if record.version == version
        ]:
            return self.load(matches)[0]
        raise MissingModelError(f"there is no model version {version}")

    def load_in_groups(
        self, max_nodes: int = MAX_LOADED_NODES
    ) -> Iterator[list[Model]]:
        """Yield all models in groups of at most `max_nodes` nodes, holding one group in memory at a time."""
        if not (records := self.records()):
            return
        node_counts = Counter(
            dict(self.nodes(records).groupBy("model_version").count().collect())
        )
        group, remaining_capacity = [], max_nodes
        for record in records:
            if group and node_counts[record.version] > remaining_capacity:
                yield self._read(group, max_nodes)
                group, remaining_capacity = [], max_nodes
            group.append(record)
            remaining_capacity -= node_counts[record.version]
        yield self._read(group, max_nodes)

    def nodes(self, records: Sequence[ModelRecord]) -> DataFrame:
        """Read the tree nodes of the given models."""
        external_versions = {row.model_version for row in self._adopted_rows}
        paths = [
            self._nodes_of(record).path
            for record in records
            if record.version not in external_versions
        ]
        node_dfs = (
            [self.spark.read.schema(NODE_SCHEMA).parquet(*paths)] if paths else []
        )
        if self._adopted_nodes and len(paths) < len(records):
            node_dfs.append(self._adopted_nodes())
        if not node_dfs:
            raise MissingModelError("the registry holds no trees of these models")
        version_filter = col("model_version").isin(
            [record.version for record in records]
        )
        return reduce(DataFrame.unionByName, node_dfs).filter(version_filter)

    def register(
        self,
        nodes: DataFrame,
        ensemble: Ensemble,
        params: Mapping[str, float],
        metrics: Mapping[str, float | None],
        training_cutoff: date | None,
    ) -> ModelRecord:
        """Save a model as the next version. It becomes visible only after its trees are written."""
        version = str(
            max((int(record.version) for record in self.records()), default=0) + 1
        )
        record = ModelRecord(
            version=version,
            run_id=uuid.uuid4().hex,
            training_cutoff=training_cutoff,
            params=dict(params),
            metrics=dict(metrics),
            base_margin=ensemble.base_margin,
            features=ensemble.features,
        )
        versioned_df = nodes.withColumn("model_version", lit(version)).to(NODE_SCHEMA)
        versioned_df.write.parquet(self._nodes_of(record).path)
        (self._versions / f"{version}.json").create_json(asdict(record))
        log.info("registered model v%s", version)
        return record

    def promote(self, version: str | None = None) -> str:
        """Promote a version to champion. Defaults to the latest version."""
        versions = [record.version for record in self.records()]
        version = version or next(reversed(versions), None)
        if version not in versions:
            raise MissingModelError(f"there is no model version {version} to promote")
        promotion = {"version": version, "promoted_at": datetime.now(UTC)}
        self._promotions.add_entry(promotion, after=self._promotions.last_entry())
        log.info("model v%s is now the champion", version)
        return version

    @cached_property
    def _adopted_rows(self) -> list[Row]:
        return [] if self._adopted_models is None else self._adopted_models().collect()

    def _read(
        self, records: Sequence[ModelRecord], max_nodes: int = MAX_LOADED_NODES
    ) -> list[Model]:
        nodes_by_version = defaultdict(list)
        for node in collect_nodes(self.nodes(records), max_nodes):
            nodes_by_version[node["model_version"]].append(node)
        return [
            Model(
                record,
                build_ensemble(
                    nodes_by_version[record.version],
                    record.features,
                    record.base_margin,
                ),
            )
            for record in records
        ]

    def _nodes_of(self, record: ModelRecord) -> Location:
        return self._versions / f"{record.version}-{record.run_id}"

    def _own_record(self, file_name: str) -> ModelRecord:
        metadata = (self._versions / file_name).read_json()
        cutoff = metadata["training_cutoff"] and parse_date(metadata["training_cutoff"])
        return ModelRecord(
            **metadata
            | {"training_cutoff": cutoff, "features": tuple(metadata["features"])}
        )


def _row_to_model_record(row: Row) -> ModelRecord:
    return ModelRecord(
        version=row.model_version,
        run_id=row.run_id,
        training_cutoff=row.training_cutoff_date,
        params={
            name: row[name] for name in ("n_estimators", "max_depth", "learning_rate")
        },
        metrics={"f1": row.test_f1, "roc_auc": row.test_roc_auc},
        base_margin=row.base_margin,
    )
