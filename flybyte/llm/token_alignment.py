"""Align two tokenizers over a corpus, as needed to transfer logits or embeddings between them.

A text is split into groups at the byte offsets where both A and B have a token boundary. A link is a pair of
tokens whose byte spans overlap. Texts are deduplicated, so each distinct text is tokenized and aligned once.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    broadcast,
    col,
    count,
    count_if,
    explode,
    posexplode,
    sha2,
    split,
    struct,
    substring_index,
    transform,
    unhex,
    when,
    zeroifnull,
)

from flybyte.llm.corpus import document_id, utf8_text
from flybyte.llm.tasks import CachedBroadcast, slice_text_batches
from flybyte.llm.token_overlaps import TokenizerPair
from flybyte.operators.keyed import MAX_BROADCAST_BYTES, skew_aware_join
from flybyte.sources.scratch import materialize_with_metrics, new_scratch_path

_SIZES = ("n_a", "n_b", "n_groups", "n_links")
_ALIGNED = (
    "digest binary, n_copies long, n_a long, n_b long, n_groups long, n_links long, "
    "groups string, pairs array<long>, uses array<int>"
)
_WRITE_OPTIONS = {"compression": "zstd", "parquet.block.size": str(32 << 20)}
_PAIR_BYTES = 64
_COUNT_THRESHOLDS = [1 << bits for bits in range(63)]
# Two tokenizations and their links use about 80x the text size in memory.
_SLICE_BYTES = 1 << 19


@dataclass(frozen=True)
class TokenAlignment:
    """Result of `align_tokenizers`."""

    documents: DataFrame
    """Per input row: `doc_id`, `n_a`, `n_b`, `n_groups`, `n_links`, `n_best`, `count_sum` and `groups`."""
    pairs: DataFrame
    """Per linked (`a_id`, `b_id`): document frequency `n_documents`, and `is_best` if it is the highest for `a_id`."""


def align_tokenizers(
    docs: DataFrame,
    tokenizers: TokenizerPair,
    groups_as: Callable[[Column], Column] = lambda groups: groups,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> TokenAlignment:
    """Align both tokenizations of each space-prefixed text and compute the document frequency of linked id pairs.

    `n_best` counts a document's links whose pair is the most frequent for its A id, including ties.
    `count_sum` is the sum of `n_documents` over its links. `groups` serializes the ids as `a1,a2|b1;a3|b2,b3`.
    This is several times the text size, so `groups_as` can transform or shrink it before it is stored. Counts
    of the most frequent pairs are broadcast up to `max_broadcast_bytes`, which only affects performance.

    A text that is null, empty or does not round-trip through both tokenizers gets zero counts and an empty
    `groups` string. Long texts are not truncated and use about 80x their size in a single task's memory.
    Every row counts as a document, including duplicates and rows without an id. Other columns are ignored,
    and an empty corpus returns no rows.
    """
    spark = docs.sparkSession
    scratch_path = new_scratch_path(docs.sparkSession, "aligned-texts")
    texts = docs.select(document_id(), utf8_text().alias("text"))
    digest = unhex(sha2("text", 256)).alias("digest")
    aligned = (
        texts.groupBy("text")
        .agg(count("*").alias("n_copies"))
        .select("*", digest)
        .mapInArrow(
            partial(_align_batches, tokenizers=CachedBroadcast(spark, tokenizers)),
            _ALIGNED,
        )
        .withColumn("groups", groups_as(col("groups")))
    )
    aligned.write.options(**_WRITE_OPTIONS).parquet(scratch_path)
    aligned = spark.read.schema(aligned.schema).parquet(scratch_path)

    pairs_per_threshold = array(
        *(count_if(col("n_documents") >= n) for n in _COUNT_THRESHOLDS)
    ).alias("n_pairs")
    pair_counts, metrics = materialize_with_metrics(
        _count_pairs(aligned, tokenizers.n_b_ids), pairs_per_threshold
    )
    threshold_index = sum(
        n_pairs * _PAIR_BYTES > max_broadcast_bytes for n_pairs in metrics["n_pairs"]
    )
    scores = _score_texts(aligned, pair_counts, _COUNT_THRESHOLDS[threshold_index])
    text_stats = aligned.join(scores, "digest", "left").select(
        "digest",
        *_SIZES,
        *(zeroifnull(name).alias(name) for name in ("n_best", "count_sum")),
        "groups",
    )
    documents = skew_aware_join(
        texts.select("doc_id", digest), text_stats, "digest"
    ).drop("digest")
    return TokenAlignment(documents, pair_counts.drop("pair"))


def parse_groups(groups: Column) -> Column:
    """Parse a serialized `groups` string into an array of structs with the id arrays `a` and `b`."""

    def parse_group(group: Column) -> Column:
        id_arrays = (
            split(substring_index(group, "|", side), ",").cast("array<int>")
            for side in (1, -1)
        )
        return struct(
            *(ids.alias(name) for ids, name in zip(id_arrays, "ab", strict=True))
        )

    return transform(array_remove(split(groups, ";"), ""), parse_group)


def _align_batches(
    batches: Iterable[pa.RecordBatch], tokenizers: CachedBroadcast
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        passthrough_columns = {"digest": batch["digest"], "n_copies": batch["n_copies"]}
        yield pa.record_batch(
            passthrough_columns | tokenizers.get().align(batch["text"])
        )


def _count_pairs(aligned: DataFrame, n_b_ids: int) -> DataFrame:
    """Count documents per id pair. Window partitions are bounded by B's vocabulary size, not the corpus size."""
    max_count = F.max("n_documents").over(Window.partitionBy("a_id"))
    return (
        aligned.select(explode("pairs").alias("pair"), "n_copies")
        .groupBy("pair")
        .agg(F.sum("n_copies").alias("n_documents"))
        .selectExpr(
            f"int(pair div {n_b_ids}) as a_id", f"int(pair % {n_b_ids}) as b_id", "*"
        )
        .withColumn("is_best", col("n_documents") == max_count)
    )


def _score_texts(
    aligned: DataFrame, pair_counts: DataFrame, min_broadcast_count: int
) -> DataFrame:
    """Compute `n_best` and `count_sum` for each distinct text.

    Pair counts of at least `min_broadcast_count` are broadcast, and their links are aggregated map-side.
    Only the links of rarer pairs are shuffled, so that join is small and has no hot key.
    """
    uses = col("uses")
    is_common = col("n_documents") >= min_broadcast_count
    links = aligned.select("digest", uses, posexplode("pairs").alias("place", "pair"))
    links = links.withColumn("uses", uses[col("place")])
    common = broadcast(pair_counts.filter(is_common))
    joined = links.join(common, "pair")
    if min_broadcast_count > 1:
        rare = pair_counts.filter(~is_common).hint("shuffle_hash")
        joined = joined.unionByName(
            skew_aware_join(
                links.join(common, "pair", "left_anti"), rare, "pair", "inner"
            )
        )
    return joined.groupBy("digest").agg(
        F.sum(when(col("is_best"), uses)).alias("n_best"),
        F.sum(uses * col("n_documents")).alias("count_sum"),
    )
