"""Validate raw API responses and extract typed fields from their JSON bodies."""

import uuid
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    is_valid_utf8,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import DataType

from flybyte.functions.values import utc_date

DOCUMENT = "document"
HTTP_OK = 200
HTTP_RATE_LIMITED = 429

# Columns added by a raw file scan: the source file and, for corrupt records, the reason and raw text.
FILE, DAMAGE, DAMAGED_TEXT = DAMAGE_COLUMNS = ("file", "damage", "damaged_text")

_JSON_OBJECT_START_PATTERN = r"\A\s*\{"


def parse_responses(responses_df: DataFrame) -> DataFrame:
    """Replace `body` with the parsed `document`, which is null unless the response is usable.

    A usable response has status 200 and a body that is one complete JSON object.
    """
    body = col("body")
    should_parse = (col("http_status") == HTTP_OK) & body.rlike(
        _JSON_OBJECT_START_PATTERN
    )
    # Spark's parser stops after the first value, so append a random sentinel to detect trailing text.
    sentinel = uuid.uuid4().hex
    wrapped_json = when(should_parse, concat(lit("["), body, lit(f',"{sentinel}"]')))
    # The generator blocks predicate pushdown, so downstream filters do not parse the body again.
    parsed_df = responses_df.withColumn(
        DOCUMENT, explode(array(try_parse_json(wrapped_json)))
    )
    is_complete = try_variant_get(DOCUMENT, "$[1]", "string") == sentinel
    return parsed_df.withColumn(DOCUMENT, when(is_complete, col(DOCUMENT))).drop("body")


def parse_and_validate_responses(scanned_df: DataFrame) -> DataFrame:
    """Apply `parse_responses` to a scan, also flagging HTTP 200 responses with unusable bodies as corrupt.

    Only corrupt records keep their source file and raw text, and their document is always null.
    """
    text, status = col("text"), col("status")
    is_readable = isnull(DAMAGE) & is_valid_utf8("body")
    with_originals_df = scanned_df.withColumns(
        {"text": col("body"), "status": col("http_status")}
    )
    corruption_reason = (
        when(is_usable() | ~status.eqNullSafe(HTTP_OK), None)
        .when(~is_valid_utf8(text), "not_utf8")
        .when(text.rlike(_JSON_OBJECT_START_PATTERN), "cut_off_or_malformed")
        .when(text.rlike(r"\S"), "not_an_object")
        .otherwise("empty")
    )
    parsed_df = parse_responses(
        with_originals_df.withColumn("http_status", when(is_readable, status))
    )
    diagnostic_cols = {
        FILE: col(FILE),
        DAMAGED_TEXT: make_valid_utf8(coalesce(DAMAGED_TEXT, text)),
    }
    return (
        parsed_df.withColumns(
            {DAMAGE: coalesce(DAMAGE, corruption_reason), "http_status": status}
        )
        .withColumns(
            {
                name: when(isnotnull(DAMAGE), value)
                for name, value in diagnostic_cols.items()
            }
        )
        .drop("text", "status")
    )


def drop_corrupt_records(scanned_df: DataFrame) -> DataFrame:
    """Filter out corrupt records and drop the diagnostic columns."""
    return scanned_df.filter(isnull(DAMAGE)).drop(*DAMAGE_COLUMNS)


def is_usable() -> Column:
    """Return a condition that matches usable responses in the output of `parse_responses`."""
    return col(DOCUMENT).isNotNull()


def parse_usable_responses(responses_df: DataFrame) -> DataFrame:
    """Parse responses and keep only the usable ones."""
    return parse_responses(responses_df).filter(is_usable())


def extract_body_field(path: str, data_type: DataType) -> Column:
    """Extract the field at a dotted `path` from a parsed body, or the whole body if `path` is empty.

    Values that cannot be cast to the declared type become null without affecting sibling fields.
    """
    return try_variant_get(
        DOCUMENT, f"$[0].{path}".rstrip("."), data_type.simpleString()
    )


def summarize_response_health(
    responses_by_endpoint: Mapping[str, DataFrame],
) -> DataFrame:
    """Count responses by outcome, along with duplicate deliveries, per endpoint and UTC day."""
    status = col("http_status")
    failure_conditions = {
        "n_timeouts": status.isNull(),
        "n_rate_limited": status == HTTP_RATE_LIMITED,
        "n_http_errors": ~status.isin(HTTP_OK, HTTP_RATE_LIMITED),
        "n_broken": (status == HTTP_OK) & ~col("usable"),
    }
    endpoint_dfs = (
        parse_responses(responses_df).select(
            lit(origin).alias("origin"),
            utc_date("fetched_at").alias("fetch_date"),
            "response_id",
            "http_status",
            is_usable().alias("usable"),
        )
        for origin, responses_df in responses_by_endpoint.items()
    )
    deliveries_df = reduce(DataFrame.unionByName, endpoint_dfs)
    return (
        deliveries_df.groupBy(*deliveries_df.columns)
        .count()
        .groupBy("origin", "fetch_date")
        .agg(
            count("*").alias("n_responses"),
            F.sum(col("count") - 1).alias("n_redelivered"),
            *(
                count_if(condition).alias(name)
                for name, condition in failure_conditions.items()
            ),
            count_if("usable").alias("n_usable"),
        )
    )
