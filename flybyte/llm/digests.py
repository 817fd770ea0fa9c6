"""Streaming digests of groups that may be too large to collect in memory."""

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from flybyte.schema import STRING, struct_type

_ROWS_PER_PASS = 10_000


def digest_sorted_values(
    df: DataFrame, group_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return the hex SHA-256 of each group's ascending, comma-separated `value_col` integers as `output_col`.

    SHA-256 doesn't support partial aggregation, so each group is streamed through a single task from
    Spark's sort, which can spill to disk. No group has to fit in memory.
    """
    schema = struct_type(
        df.select(*group_cols).schema.toNullable(), **{output_col: STRING}
    )
    arrow_schema = to_arrow_schema(schema)

    def digest_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for batch in batches
            for record in zip(*batch.to_pydict().values(), strict=True)
        )
        digests = (
            (*key, _digest(group))
            for key, group in groupby(records, lambda record: record[:-1])
        )
        for chunk in batched(digests, _ROWS_PER_PASS):
            yield pa.record_batch(list(zip(*chunk, strict=True)), schema=arrow_schema)

    sorted_df = (
        df.select(*group_cols, value_col)
        .repartition(*group_cols)
        .sortWithinPartitions(*group_cols, value_col)
    )
    return sorted_df.mapInArrow(digest_groups, schema)


def _digest(records: Iterable[tuple]) -> str:
    digest = hashlib.sha256()
    for chunk_index, chunk in enumerate(batched(records, _ROWS_PER_PASS)):
        digest.update(
            b"," * (chunk_index > 0) + b",".join(b"%d" % record[-1] for record in chunk)
        )
    return digest.hexdigest()
