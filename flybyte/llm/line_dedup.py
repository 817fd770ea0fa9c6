"""Deduplication of repeated runs of lines, using winnowing over line hashes.

A window is a minimal run that qualifies as a duplicate. Its minimum line hash is its fingerprint, so two
copies of a run always select the same line. Each selected position is joined to the first occurrence of its
fingerprint, and the match is extended in both directions. Matches of adjacent fingerprints overlap, so each
only needs to extend by one window, and a document's full hash array is never shuffled.

A common line can appear in many runs that differ from the one at its first occurrence. These runs are
matched in a second pass, keyed on both the fingerprint and its run.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from operator import add, and_

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_size,
    col,
    collect_set,
    count,
    flatten,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from flybyte.llm.arrays import list_array, lengths_to_offsets, offsets_to_row_indices
from flybyte.llm.corpus import DOCUMENT_KEY_TYPE, document_key, unpack_result, utf8_text
from flybyte.llm.tasks import slice_text_batches
from flybyte.operators.bloom import BloomFilter
from flybyte.operators.keyed import skew_aware_join
from flybyte.sources.scratch import materialize, materialize_with_count

MIN_LINES = 3
MIN_WORDS = 50

# The three arrays describe the context lines, centred on the fingerprint. Lines past either end of the
# document have a word count of zero. `bounds` has one extra element marking the end of the last line.
_FINGERPRINT_SCHEMA = (
    f"key {DOCUMENT_KEY_TYPE}, hashes array<long>, words array<int>, bounds array<int>"
)


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = MIN_LINES, min_words: int = MIN_WORDS
) -> DataFrame:
    """Remove runs of lines that duplicate an earlier run, and add an `n_lines_removed` column.

    A run qualifies if it has at least `min_lines` lines or `min_words` words. Occurrences are ordered by
    `doc_id`, then by position in the text. Leading and trailing whitespace is ignored when comparing lines.
    Blank lines are not counted, and are kept or removed with the preceding line.

    All rows and columns are preserved. Null and empty texts are unchanged, and a text with every line removed
    becomes empty. Rows with the same id and text are treated as one document and get the same result; other
    id ties are broken by text hash, and null ids sort last. Long texts are not truncated and need several
    times their size in a single task's memory. An empty corpus returns no rows.
    """
    spans = find_repeated_runs(docs, min_lines, min_words)
    spans_by_doc = spans.groupBy("key").agg(
        sort_array(collect_set(struct("start", "end"))).alias("cuts")
    )
    spans_by_doc, n_affected_docs = materialize_with_count(spans_by_doc)
    keyed_docs = docs.select(struct("*").alias("row"), document_key().alias("key"))
    # Most documents are unchanged, so use a Bloom filter to avoid shuffling their texts.
    bloom_filter = BloomFilter.of(spans_by_doc.select("key"), n_affected_docs)
    joined = skew_aware_join(
        bloom_filter.passing(keyed_docs), spans_by_doc.hint("shuffle_hash"), "key"
    )
    joined = joined.unionByName(
        bloom_filter.failing(keyed_docs), allowMissingColumns=True
    )
    has_duplicates = col("cuts").isNotNull()
    text = col("row.text")
    lines = when(has_duplicates, split(text, "\n"))
    result = struct(
        when(has_duplicates, array_join("kept", "\n")).otherwise(text).alias("text"),
        when(has_duplicates, size("lines") - size("kept"))
        .otherwise(0)
        .alias("n_lines_removed"),
    )
    deduped = joined.withColumn("lines", lines).withColumn(
        "kept", _exclude_line_ranges(col("lines"), col("cuts"))
    )
    return unpack_result(deduped.select("row", result.alias("result")))


def find_repeated_runs(
    docs: DataFrame, min_lines: int = MIN_LINES, min_words: int = MIN_WORDS
) -> DataFrame:
    """Return the line ranges to remove, as a document `key` and [`start`, `end`). Ranges may overlap."""
    if min(min_lines, min_words) < 1:
        raise ValueError("a run has at least one line and one word")
    reach = min_lines - 1
    texts = docs.select(document_key().alias("key"), utf8_text().alias("text"))
    anchors = materialize(
        texts.mapInArrow(
            partial(_winnow, reach=reach, min_words=min_words), _FINGERPRINT_SCHEMA
        )
    )
    anchors = anchors.withColumns(
        {
            "fingerprint": col("hashes")[reach],
            "position": struct("key", col("bounds")[reach]),
        }
    )
    first_seen = _first_duplicate_occurrences(
        anchors, "fingerprint", struct("position", "hashes")
    )
    repeats = skew_aware_join(anchors, first_seen, "fingerprint", "inner").filter(
        "position != first.position"
    )

    runs = materialize(
        repeats.select("position", inline(_candidate_runs(reach, min_words)))
    )
    unmatched = runs.filter(~col("matches_first"))
    duplicates = skew_aware_join(
        unmatched,
        _first_duplicate_occurrences(unmatched, "run", col("position")),
        "run",
        "inner",
    )
    span_columns = ["position.key", "start", "end"]
    return (
        runs.filter("matches_first")
        .select(*span_columns)
        .union(duplicates.filter(col("position") != col("first")).select(*span_columns))
    )


def _first_duplicate_occurrences(df: DataFrame, key: str, value: Column) -> DataFrame:
    grouped = df.groupBy(key).agg(
        F.min(value).alias("first"), count("*").alias("n_rows")
    )
    return grouped.filter(col("n_rows") > 1).drop("n_rows")


def _candidate_runs(reach: int, min_words: int) -> Column:
    """Build an array of qualifying runs by extending a fingerprint left and right, up to a full window."""
    hashes, word_counts, bounds, first_hashes = map(
        col, ("hashes", "words", "bounds", "first.hashes")
    )

    def build_run(left: int, right: int) -> Column:
        lines = range(reach - left, reach + right + 1)
        in_bounds = (word_counts[lines.start] > 0) & (word_counts[lines[-1]] > 0)
        is_long_enough = lit(len(lines) > reach) | (
            reduce(add, (word_counts[line] for line in lines)) >= min_words
        )
        run = struct(
            xxhash64(lit(left), *(hashes[line] for line in lines)).alias("run"),
            reduce(and_, (hashes[line] == first_hashes[line] for line in lines)).alias(
                "matches_first"
            ),
            bounds[lines.start].alias("start"),
            bounds[lines.stop].alias("end"),
        )
        return when(in_bounds & is_long_enough, run)

    extents = [
        (left, right) for left in range(reach + 1) for right in range(reach + 1 - left)
    ]
    return array_compact(array(*(build_run(*extent) for extent in extents)))


def _exclude_line_ranges(lines: Column, spans: Column) -> Column:
    """Return the lines that fall outside every range in `spans`."""
    excluded = flatten(
        transform(spans, lambda span: sequence(span["start"], span["end"] - 1))
    )
    indices = sequence(lit(0), array_size(lines) - 1)
    return transform(array_except(indices, excluded), lambda i: lines[i])


def _winnow(
    batches: Iterable[pa.RecordBatch], reach: int, min_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        # Pad with empty lines so that windows and extensions never cross into another document.
        padded = [_hash_lines(text, reach) for text in batch["text"].to_pylist()]
        table = np.array([line for lines in padded for line in lines], np.uint64)
        hashes, word_counts, line_numbers = table.view(np.int64).T
        windows = np.flatnonzero(word_counts)[:, None] + np.arange(reach + 1)
        cumulative_words = word_counts[windows].cumsum(axis=1)
        is_complete = (cumulative_words[:, -1] >= min_words) | (
            word_counts[windows[:, -1]] > 0
        )
        in_window = cumulative_words - word_counts[windows] < min_words
        min_offsets = np.where(
            in_window, hashes[windows], np.iinfo(np.int64).max
        ).argmin(axis=1)
        selected = np.unique((windows[:, 0] + min_offsets)[is_complete])
        context_indices = selected[:, None] + np.arange(-reach, reach + 2)
        doc_indices = offsets_to_row_indices(
            lengths_to_offsets([len(lines) for lines in padded])
        )[selected]
        yield pa.record_batch(
            {
                "key": batch["key"].take(doc_indices),
                "hashes": _rows(hashes[context_indices[:, :-1]]),
                "words": _rows(word_counts[context_indices[:, :-1]].astype(np.int32)),
                "bounds": _rows(line_numbers[context_indices].astype(np.int32)),
            }
        )


def _hash_lines(text: bytes, padding: int) -> list[tuple[int, int, int]]:
    """Return (hash, word count, line number) for each non-blank line, with empty lines padding both ends."""
    lines = text.split(b"\n")
    non_blank = [
        (xxhash.xxh3_64_intdigest(line), len(line.split()), line_number)
        for line_number, line in enumerate(map(bytes.strip, lines))
        if line
    ]
    return [(0, 0, 0)] * padding + non_blank + [(0, 0, len(lines))] * (padding + 1)


def _rows(matrix: np.ndarray) -> pa.Array:
    return list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
