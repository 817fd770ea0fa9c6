"""A positional inverted index over a corpus, with phrase and proximity search.

The index is partitioned by document into size-bounded segments, each with consecutive word positions.
This spreads high-frequency terms across all segments and keeps each phrase match within one segment.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnull, length, lit, pmod, sequence

from flybyte.llm.arrays import flatten_lists, list_array, lengths_to_offsets
from flybyte.llm.corpus import DOCUMENT_KEY_TYPE, document_id, document_key, utf8_text
from flybyte.llm.phrases import PhraseSet, Postings, merge_spans
from flybyte.llm.tasks import slice_text_batches
from flybyte.llm.words import split_words
from flybyte.operators.bloom import BloomFilter
from flybyte.sources.scratch import materialize_with_count

SEGMENT_BYTES = 4 << 20
QUERY_BLOCK_BYTES = 32 << 20

# Rows with a term are posting lists. Rows with a null term are documents, whose `positions` hold their
# [start, end) word range. Both are stored in one table so that they are committed together.
_INDEX_SCHEMA = f"segment long, term binary, positions array<int>, document int, doc_id long, key {DOCUMENT_KEY_TYPE}"
_MATCHES_SCHEMA = "segment long, document int, item_id string, start int, end int"
_WRITE_OPTIONS = {"parquet.writer.version": "v2", "parquet.enable.dictionary": "false"}
_ITEM_OVERHEAD_BYTES = 64


class PositionalIndex:
    """An index stored in a shared folder. Documents are identified by (`segment`, `document`)."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._rows = spark.read.schema(_INDEX_SCHEMA).parquet(folder)

    @classmethod
    def build(
        cls, docs: DataFrame, folder: str, segment_bytes: int = SEGMENT_BYTES
    ) -> "PositionalIndex":
        """Index all words in `docs` and write to a new folder, without a shuffle. See `words.split_words`."""
        texts = docs.select(
            document_id(), document_key().alias("key"), utf8_text().alias("text")
        )
        index_rows = texts.mapInArrow(
            partial(_index_segments, segment_bytes=segment_bytes), _INDEX_SCHEMA
        )
        index_rows.write.options(**_WRITE_OPTIONS).parquet(folder)
        return cls(docs.sparkSession, folder)

    def documents(self) -> DataFrame:
        """Return `segment`, `document`, `doc_id`, `key` and `n_words` for every indexed document."""
        n_words = (
            (col("positions")[1] - col("positions")[0]).cast("long").alias("n_words")
        )
        return self._rows.filter(isnull("term")).select(
            "segment", "document", "doc_id", "key", n_words
        )

    def search(
        self,
        items: DataFrame,
        window_words: int,
        slop: int = 0,
        block_bytes: int = QUERY_BLOCK_BYTES,
    ) -> DataFrame:
        """Find all occurrences of the phrases in `items` (`item_id`, `text`).

        A phrase is any `window_words` consecutive words of an item, or the whole item if it is shorter.
        It matches where its words appear in order with at most `slop` other words between them. The
        result has one row per `segment`, `document`, `item_id` (cast to string) and word span
        [`start`, `end`) covered by the item's matches.

        The index is scanned once and filtered to the query terms. Segments are hashed into buckets, and
        items into blocks of about `block_bytes`. Each task holds one block in memory and streams the
        segments of one bucket.
        """
        queries, n_bytes = materialize_with_count(
            items.select(
                col("item_id").cast("string"), utf8_text().alias("text")
            ).distinct(),
            F.sum(length("text") + _ITEM_OVERHEAD_BYTES),
        )
        terms, n_terms = materialize_with_count(
            queries.mapInArrow(_extract_query_terms, "term binary").distinct()
        )
        candidate_rows = BloomFilter.of(terms, n_terms).passing(
            self._rows.drop("doc_id", "key")
        )

        n_tasks = int(items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        n_buckets = min(n_tasks, self._rows.rdd.getNumPartitions()) or 1
        n_blocks = n_bytes // block_bytes + 1
        n_partitions = n_buckets * n_blocks
        block = pmod(F.hash("item_id", "text"), n_blocks)
        bucket = pmod(F.hash("segment"), n_buckets)
        block_partitions = sequence(block * n_buckets, (block + 1) * n_buckets - 1)
        bucket_partitions = sequence(bucket, lit(n_partitions - 1), lit(n_buckets))
        return (
            candidate_rows.withColumn("cell", explode(bucket_partitions))
            .unionByName(
                queries.withColumn("cell", explode(block_partitions)),
                allowMissingColumns=True,
            )
            .repartitionById(n_partitions, "cell")
            .sortWithinPartitions("segment")
            .mapInArrow(
                partial(_search_partition, window_words=window_words, slop=slop),
                _MATCHES_SCHEMA,
            )
        )


def _index_segments(
    batches: Iterable[pa.RecordBatch], segment_bytes: int
) -> Iterator[pa.RecordBatch]:
    first_segment = TaskContext.get().partitionId() << 32
    for segment, batch in enumerate(
        slice_text_batches(batches, segment_bytes), first_segment
    ):
        terms, offsets, _ = split_words(batch["text"])
        terms = terms.dictionary_encode()
        term_ids = terms.indices.to_numpy()
        # Sort by term id in the high 32 bits, then recover each word's position from the low 32 bits.
        positions = np.sort(
            term_ids.astype(np.int64) << 32 | np.arange(len(term_ids))
        ).astype(np.int32)
        doc_bounds = np.stack([offsets[:-1], offsets[1:]], axis=1).astype(np.int32)
        n_terms = len(terms.dictionary)
        n_documents = len(batch)
        yield pa.record_batch(
            {
                "segment": np.full(n_documents, segment),
                "term": pa.nulls(n_documents, pa.binary()),
                "positions": list_array(
                    doc_bounds.ravel(), 2 * np.arange(n_documents + 1)
                ),
                "document": np.arange(n_documents, dtype=np.int32),
                "doc_id": batch["doc_id"],
                "key": batch["key"],
            }
        )
        yield pa.record_batch(
            {
                "segment": np.full(n_terms, segment),
                "term": terms.dictionary.cast(pa.binary()),
                "positions": list_array(
                    positions, lengths_to_offsets(np.bincount(term_ids))
                ),
                "document": pa.nulls(n_terms, pa.int32()),
                "doc_id": pa.nulls(n_terms, pa.int64()),
                "key": pa.nulls(n_terms, batch["key"].type),
            }
        )


def _extract_query_terms(items: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the items' terms, plus a null term so that document rows pass the Bloom filter."""
    for batch in slice_text_batches(items):
        terms = split_words(batch["text"]).terms.unique().cast(pa.binary())
        yield pa.record_batch(
            {"term": pa.concat_arrays([terms, pa.nulls(1, pa.binary())])}
        )


def _search_partition(
    batches: Iterable[pa.RecordBatch], window_words: int, slop: int
) -> Iterator[pa.RecordBatch]:
    """Search one partition. Rows must be sorted by segment, with the query items (null segment) first."""
    phrase_sets: list[PhraseSet] = []
    for segment, segment_batches in groupby(
        _split_by_segment(batches), lambda batch: batch["segment"][0].as_py()
    ):
        table = pa.Table.from_batches(segment_batches)
        if segment is None:
            item_batches = slice_text_batches(table.combine_chunks().to_batches())
            phrase_sets = [PhraseSet(batch, window_words) for batch in item_batches]
            continue
        documents = table.filter(pc.field("term").is_null()).sort_by("document")
        doc_bounds = flatten_lists(documents["positions"])[0].reshape(-1, 2)
        term_rows = table.filter(pc.field("term").is_valid())
        postings = Postings(
            term_rows["term"].combine_chunks(), *flatten_lists(term_rows["positions"])
        )
        yield from (
            _search_segment(segment, doc_bounds, postings, phrases, slop)
            for phrases in phrase_sets
        )


def _split_by_segment(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ends = pc.run_end_encode(batch["segment"]).run_ends.to_pylist()
        yield from (batch[start:end] for start, end in pairwise([0, *ends]))


def _search_segment(
    segment: int,
    doc_bounds: np.ndarray,
    postings: Postings,
    phrases: PhraseSet,
    slop: int,
) -> pa.RecordBatch:
    spans = np.empty((3, 0), np.int64)
    for matched_items, starts, ends in phrases.occurrences(postings, slop):
        doc_indices = np.searchsorted(doc_bounds[:, 0], starts, "right") - 1
        in_bounds = ends <= doc_bounds[doc_indices, 1]
        new_spans = np.stack(
            [doc_indices * len(phrases.item_ids) + matched_items, starts, ends]
        )[:, in_bounds]
        spans = merge_spans(np.concatenate([spans, new_spans], axis=1))
    doc_indices, item_indices = np.divmod(spans[0], len(phrases.item_ids))
    return pa.record_batch(
        {
            "segment": np.full(len(doc_indices), segment),
            "document": doc_indices.astype(np.int32),
            "item_id": phrases.item_ids.take(item_indices),
            "start": (spans[1] - doc_bounds[doc_indices, 0]).astype(np.int32),
            "end": (spans[2] - doc_bounds[doc_indices, 0]).astype(np.int32),
        }
    )
