"""Document keys and helpers for applying operator results to corpus rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, xxhash64

from flybyte.operators.bloom import BloomFilter
from flybyte.operators.keyed import fits_broadcast

DOCUMENT_KEY_TYPE = "struct<id:long,content:long>"

_MAX_DOC_ID = 2**63 - 1


def document_id() -> Column:
    """Return `doc_id` cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def utf8_text() -> Column:
    """Return `text` as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("string"), lit("")).cast("binary")


def document_key() -> Column:
    """Return a key that identifies and orders documents, even with duplicate or null ids.

    Rows with the same id and text count as one document. Null ids sort last.
    """
    return F.struct(
        coalesce(document_id(), lit(_MAX_DOC_ID)).alias("id"),
        xxhash64(utf8_text()).alias("content"),
    )


def filter_by_keys(docs: DataFrame, listed: DataFrame, keep_listed: bool) -> DataFrame:
    """Keep (if `keep_listed`) or drop the rows of `docs` whose `document_key` is in `listed.key`.

    If the keys can be broadcast, no text is shuffled. Otherwise only rows that pass a Bloom filter
    are shuffled. `listed` is evaluated multiple times.
    """
    keys = listed.select("key.*")
    join_type = "left_semi" if keep_listed else "left_anti"
    rows = docs.select(F.struct("*").alias("row"), document_key().alias("key")).select(
        "row", "key.*"
    )
    if fits_broadcast(keys):
        return rows.join(broadcast(keys), keys.columns, join_type).select("row.*")
    bloom_filter = BloomFilter.of(keys, keys.count())
    joined = bloom_filter.passing(rows).join(
        keys.hint("shuffle_hash"), keys.columns, join_type
    )
    return (
        joined if keep_listed else joined.unionByName(bloom_filter.failing(rows))
    ).select("row.*")


def with_struct_fields(rows: DataFrame, result: Column) -> DataFrame:
    """Add each field of the `result` struct to `rows` as a top-level column."""
    return unpack_result(
        rows.select(F.struct("*").alias("row"), result.alias("result"))
    )


def unpack_result(packed: DataFrame) -> DataFrame:
    """Flatten the `row` and `result` structs into columns. `result` takes precedence on name collisions.

    Nesting the caller's columns in `row` isolates them from an operator's intermediate columns.
    """
    columns = {
        name.lower(): col(struct)[name].alias(name)
        for struct in ("row", "result")
        for name in packed.schema[struct].dataType.names
    }
    return packed.select(*columns.values())
