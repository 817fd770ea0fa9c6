"""Storage for run artifacts: reports, metrics and quarantined input."""

import uuid
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import element_at, lit, replace, split, url_decode
from pyspark.sql.types import StructType

from flybyte.schema import STRING, struct_type
from flybyte.sources.files import Location
from flybyte.sources.scratch import create_small_df


class RunLog:
    """Stores Parquet outputs by kind and run. A rerun adds an attempt; reads return the latest completed one."""

    def __init__(self, folder: Location) -> None:
        self._folder = folder

    def write(
        self, kind: str, run: object, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write `df` as a new attempt and return a DataFrame backed by the written files."""
        started_at = f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
        attempt_dir = (
            self._folder / kind / str(run) / f"{started_at}-{uuid.uuid4().hex[:8]}"
        )
        df.write.parquet(attempt_dir.path, partitionBy=list(partition_by) or None)
        (attempt_dir / "_schema.json").create_json(df.schema.toNullable().jsonValue())
        return self._read(attempt_dir).select(*df.columns)

    def read(self, kind: str, run: object) -> DataFrame:
        """Read a run's latest completed attempt."""
        attempt_dir = self._last_attempt(kind, run)
        if attempt_dir is None:
            raise LookupError(f"nothing is recorded for {kind} of {run}")
        return self._read(attempt_dir)

    def read_all(self, kind: str, schema: StructType) -> DataFrame:
        """Read every run's latest completed attempt and add a `run` column. The output must be unpartitioned."""
        spark = self._folder.spark
        attempt_dirs = (
            self._last_attempt(kind, run) for run in (self._folder / kind).names()
        )
        if not (
            paths := [attempt_dir.path for attempt_dir in attempt_dirs if attempt_dir]
        ):
            return create_small_df(spark, [], struct_type(schema, run=STRING))
        encoded_run = element_at(split("_metadata.file_path", "/"), -3)
        run = url_decode(replace(encoded_run, lit("+"), lit("%2B")))
        return spark.read.schema(schema).parquet(*paths).withColumn("run", run)

    def runs(self, kind: str) -> list[str]:
        """List the runs that have a completed output of this kind."""
        return [
            run
            for run in (self._folder / kind).names()
            if self._last_attempt(kind, run)
        ]

    def _last_attempt(self, kind: str, run: object) -> Location | None:
        run_dir = self._folder / kind / str(run)
        attempt_dirs = (run_dir / name for name in reversed(run_dir.names()))
        return next(
            (
                attempt_dir
                for attempt_dir in attempt_dirs
                if (attempt_dir / "_schema.json").exists()
            ),
            None,
        )

    @staticmethod
    def _read(attempt_dir: Location) -> DataFrame:
        schema = StructType.fromJson((attempt_dir / "_schema.json").read_json())
        return attempt_dir.spark.read.schema(schema).parquet(attempt_dir.path)
