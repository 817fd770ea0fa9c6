"""Detect benchmark contamination in a training corpus using a positional index."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    sort_array,
    struct,
)

from flybyte.llm.corpus import filter_by_keys
from flybyte.llm.positional_index import PositionalIndex
from flybyte.sources.scratch import materialize, new_scratch_path

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5


def compute_contamination(
    docs: DataFrame | PositionalIndex,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    slop: int = 0,
) -> DataFrame:
    """Return `doc_id`, `key`, `n_words`, `n_hit`, `item_ids`, `matches` and `contaminated` for each row.

    `benchmark` has `item_id` and `text` columns. A word is a hit if it is part of a match of `window_words`
    consecutive words of an item, or of an entire shorter item, allowing up to `slop` intervening words.
    `matches` lists the matched word spans with their item ids, and `item_ids` lists those ids, sorted as
    strings. A document is contaminated if it has hits covering at least `min_hit_percent` of its words.

    Pass a stored index instead of the corpus to check another benchmark without reindexing.

    Null and empty texts have no words in either input, and texts are never truncated. Each row is evaluated
    independently, even with a null or duplicate id. Duplicate items count once, and items with a null id
    produce hits but are omitted from `item_ids`. Other columns are ignored. An empty benchmark has no hits.
    A long text needs roughly 20 times its size in memory within a single task.
    """
    if isinstance(docs, DataFrame):
        docs = PositionalIndex.build(
            docs, new_scratch_path(docs.sparkSession, "word-index")
        )
    matches_by_doc = (
        docs.search(benchmark, window_words, slop)
        .groupBy("segment", "document")
        .agg(
            sort_array(collect_set(struct("start", "end", "item_id"))).alias("matches")
        )
    )
    matches = coalesce("matches", array())
    n_hit = col("n_hit")
    return (
        docs.documents()
        .join(matches_by_doc, ["segment", "document"], "left")
        .select(
            "doc_id",
            "key",
            "n_words",
            _count_covered_words(matches).alias("n_hit"),
            sort_array(array_distinct(array_compact(matches["item_id"]))).alias(
                "item_ids"
            ),
            matches.alias("matches"),
        )
        .withColumn(
            "contaminated",
            (n_hit > 0) & (100 * n_hit >= min_hit_percent * col("n_words")),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    slop: int = 0,
) -> DataFrame:
    """Drop the rows that `compute_contamination` flags as contaminated, preserving all columns."""
    report = compute_contamination(docs, benchmark, window_words, min_hit_percent, slop)
    contaminated_keys = materialize(
        report.filter("contaminated").select("key").distinct()
    )
    return filter_by_keys(docs, contaminated_keys, keep_listed=False)


def _count_covered_words(spans: Column) -> Column:
    """Count the words in the union of `spans`, which must be sorted by start."""

    def merge_span(acc: Column, span: Column) -> Column:
        end = greatest(acc["end"], span["end"])
        covered = acc["covered"] + end - greatest(acc["end"], span["start"])
        return struct(covered.alias("covered"), end.alias("end"))

    initial = struct(lit(0).cast("long").alias("covered"), lit(0).alias("end"))
    return aggregate(spans, initial, merge_span)["covered"]
