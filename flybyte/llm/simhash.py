"""Near-duplicate detection with SimHash fingerprints and sharded BK-trees.

Two fingerprints within Hamming distance r match on at least one of any r + 1 disjoint bit blocks. Each
distinct fingerprint is therefore assigned to one bucket per block, and oversized buckets are split again
on their remaining bits. Buckets are packed into shards, and each shard is indexed as a BK-tree that is
queried for the neighbours of its fingerprints.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    bit_count,
    broadcast,
    coalesce,
    col,
    collect_list,
    create_map,
    explode,
    lit,
    min_by,
    pmod,
    split,
    struct,
    to_json,
    transform,
    xxhash64,
)

from flybyte.llm.bk_tree import BkTree, build_tree, search_tree
from flybyte.llm.components import connected_components
from flybyte.llm.corpus import document_id, document_key, filter_by_keys, utf8_text
from flybyte.llm.tasks import sliced_udf
from flybyte.operators.bloom import BloomFilter
from flybyte.operators.keyed import MAX_BROADCAST_BYTES, keep_first, skew_aware_join
from flybyte.sources.scratch import materialize, materialize_with_count

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SHARD_SIZE = 4096

_SEED = 42
_SHINGLES_PER_PASS = 1 << 16
_NODE_BYTES = 16
_SEARCHES_PER_SHARD = 8
_STATES = ("before", "now")


def simhash(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash fingerprint of `text` as a signed long.

    Text is ASCII-lowercased and split on ASCII whitespace. A bit is set if it is set in the XXH64 hash of
    more than half the shingles. A text with fewer than `shingle_words` words is one shingle, and a text
    with no words hashes to zero.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(text, shingle_words) for text in texts.to_pylist()],
            pa.int64(),
        )

    return sliced_udf(compute_fingerprints, "long")(utf8_text())


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each input row.

    Documents are linked if their fingerprints differ in at most `max_distance` bits, with no false
    negatives. `component_id` is the minimum id in the connected component. Texts are never truncated; null
    and empty texts share fingerprint zero. A row with a null id is grouped but never supplies the
    `component_id`, which is null if the group has only such rows. Duplicate rows get identical results,
    other columns are ignored, and an empty corpus returns no rows. A long text needs about 20 times its
    size in memory.
    """
    hashed = materialize(
        docs.select(document_id(), simhash(shingle_words).alias("fingerprint"))
    )
    components = _min_per_component(hashed, "doc_id", max_distance, shard_size)
    return skew_aware_join(hashed, components, "fingerprint").select(
        "doc_id", "fingerprint", col("least").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Keep exactly one row per `near_duplicate_groups` group, preserving all columns.

    The row with the smallest id is kept, nulls last. Ties are broken by text hash, then by full row hash.
    """
    key = document_key().alias("key")
    hashed = materialize(docs.select(key, simhash(shingle_words).alias("fingerprint")))
    components = _min_per_component(hashed, "key", max_distance, shard_size)
    grouped = skew_aware_join(
        hashed.groupBy("key", "fingerprint").count(), components, "fingerprint"
    )
    return _deduplicate_by_key(
        docs, grouped.withColumn("wins", col("key") == col("least"))
    )


def drop_edited_near_duplicates(
    docs: DataFrame,
    originals: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Like `drop_near_duplicates`, for documents derived from `originals` by deleting lines.

    Line deduplication modifies only the later of two near-duplicates, after which they no longer match.
    This function therefore keeps the first row of each group by original text, then deduplicates those
    rows by current text. The fingerprints of both versions are linked in a single search.

    A row counts as edited if an original has its id and all its lines, but none with that id has its exact
    text. If several originals share an id, the one with the smallest fingerprint is used. All other rows
    are treated as unedited.
    """
    hashed = docs.select(
        document_key().alias("key"), simhash(shingle_words).alias("now")
    )
    hashed = materialize(hashed.groupBy("key", "now").count())
    edited = _fingerprints_before_edits(
        docs, originals, hashed.select("key"), shingle_words
    )
    versioned = materialize(
        hashed.join(edited, "key", "left").withColumn(
            "before", coalesce("before", "now")
        )
    )
    distinct = materialize(
        versioned.select(explode(array(*_STATES)).alias("fingerprint")).distinct()
    )
    roots = connected_components(link_fingerprints(distinct, max_distance, shard_size))

    canonical = versioned.select("key", *_STATES)
    for version in _STATES:
        with_roots = skew_aware_join(canonical, roots.toDF(version, "root"), version)
        canonical = keep_first(
            with_roots.withColumn(version, coalesce("root", version)),
            [version],
            ["key"],
        )
        canonical = canonical.drop(version, "root")
    flagged_keys = versioned.join(
        canonical.withColumn("wins", lit(True)), "key", "left"
    )
    return _deduplicate_by_key(docs, flagged_keys.fillna(False, ["wins"]))


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return edges between distinct `fingerprint` values.

    The edges form the same connected components as the full set of pairs within `max_distance`. The trees
    are broadcast if their size is at most `max_broadcast_bytes`, and shuffled otherwise.
    """
    candidates = _build_candidate_buckets(
        fingerprints.select("fingerprint"), max_distance, shard_size
    )
    n_candidates = candidates.count()
    shard = pmod("bucket", lit(n_candidates // shard_size + 1)).alias("shard")
    list_agg = collect_list("fingerprint").alias("fingerprints")
    trees = (
        candidates.groupBy(shard)
        .agg(list_agg)
        .mapInArrow(_build_trees, "shard long, nodes array<long>, edges array<long>")
    )
    # Split each shard's queries into several groups to spread the work of dense shards.
    searches = candidates.groupBy(
        shard, pmod(F.hash("fingerprint"), lit(_SEARCHES_PER_SHARD))
    ).agg(list_agg)
    can_broadcast = n_candidates * _NODE_BYTES <= max_broadcast_bytes
    return (
        searches.join(
            broadcast(trees) if can_broadcast else trees.hint("merge"), "shard"
        )
        .select("fingerprints", "nodes", "edges")
        .mapInArrow(
            partial(_search_trees, radius=max_distance), "fingerprint long, linked long"
        )
    )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(words[start:] for start in range(width)), strict=False)
    )
    seeds = [_SEED] * min(len(words), _SHINGLES_PER_PASS)
    bit_counts = np.zeros(64, np.int64)
    while digests := b"".join(
        map(xxhash.xxh64_digest, islice(shingles, len(seeds)), seeds)
    ):
        bit_counts += (
            np.unpackbits(np.frombuffer(digests, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(words) - width + 1).tobytes(), signed=True
    )


def _deduplicate_by_key(docs: DataFrame, flagged_keys: DataFrame) -> DataFrame:
    """Keep one row per canonical key. `flagged_keys` has each `key`, its row `count` and a `wins` flag."""
    # Most documents are canonical and have a single row, so they need no further processing.
    duplicate_keys = materialize(
        flagged_keys.filter(~col("wins") | (col("count") > 1)).select("key", "wins")
    )
    deduplicated = (
        filter_by_keys(docs, duplicate_keys.filter("wins"), keep_listed=True)
        .select(struct("*").alias("row"), document_key().alias("key"))
        .groupBy("key")
        .agg(min_by("row", xxhash64(to_json("row"))).alias("row"))
    )
    return filter_by_keys(docs, duplicate_keys, keep_listed=False).union(
        deduplicated.select("row.*")
    )


def _fingerprints_before_edits(
    docs: DataFrame, originals: DataFrame, keys: DataFrame, shingle_words: int
) -> DataFrame:
    """Return each edited document's `key` and its original fingerprint as `before`.

    A Bloom filter keeps most unedited texts from being sent to Python.
    """
    original_keys = originals.select(document_key().alias("key")).distinct()
    changed, n_changed = materialize_with_count(
        keys.join(original_keys, "key", "left_anti")
    )
    id_filter = BloomFilter.of(changed.select(col("key.id").alias("doc_id")), n_changed)
    old_docs, new_docs = (
        id_filter.passing(df.select(document_id(), "text")) for df in (originals, docs)
    )
    line_hashes = transform(
        split(col("text").cast("string"), "\n"), lambda line: F.hash(line)
    )
    old_lines = old_docs.select(
        "doc_id", simhash(shingle_words).alias("before"), line_hashes.alias("had")
    )
    new_lines = new_docs.select(
        "doc_id", document_key().alias("key"), line_hashes.alias("has")
    ).join(changed, "key")
    return (
        skew_aware_join(
            new_lines,
            keep_first(old_lines, ["doc_id"], ["before", "had"]),
            "doc_id",
            "inner",
        )
        .filter(array_size(array_except("has", "had")) == 0)
        .select("key", "before")
        .distinct()
    )


def _min_per_component(
    hashed: DataFrame, value: str, max_distance: int, shard_size: int
) -> DataFrame:
    """Return each distinct fingerprint with the minimum `value` in its connected component as `least`."""
    distinct = materialize(hashed.groupBy("fingerprint").agg(F.min(value).alias("own")))
    roots = connected_components(link_fingerprints(distinct, max_distance, shard_size))
    with_roots = distinct.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    ).withColumn("root", coalesce("root", "fingerprint"))
    min_values = with_roots.groupBy("root").agg(F.min("own").alias("least"))
    return skew_aware_join(with_roots, min_values, "root").select(
        "fingerprint", "least"
    )


def _build_candidate_buckets(
    fingerprints: DataFrame, radius: int, shard_size: int
) -> DataFrame:
    """Return `(bucket, fingerprint)` rows such that any two fingerprints within `radius` share a bucket.

    A bucket holds fingerprints that are equal under a bit mask. It has 2 to `shard_size` members, or up to
    2 ** radius when too few bits remain to split it.
    """
    pending, masks = fingerprints.withColumn("mask", lit(0).cast("long")), {0}
    final_buckets = []
    while True:
        splits = {mask: _refine_mask(mask, radius) for mask in masks}
        split_map = create_map(
            *(
                column
                for mask in splits
                for column in (
                    _long_literal(mask),
                    array(*map(_long_literal, splits[mask])),
                )
            )
        )
        entries = pending.select(
            "fingerprint", explode(split_map[col("mask")]).alias("mask")
        ).withColumn(
            "bucket", xxhash64("mask", col("fingerprint").bitwiseAND(col("mask")))
        )
        bucket_sizes = entries.groupBy("bucket").count().filter(col("count") > 1)
        candidates = materialize(
            skew_aware_join(entries, bucket_sizes, "bucket", "inner")
        )
        needs_split = (col("count") > shard_size) & (bit_count("mask") < 64 - radius)
        final_buckets.append(
            candidates.filter(~needs_split).select("bucket", "fingerprint")
        )
        pending = candidates.filter(needs_split)
        masks = {row.mask for row in pending.select("mask").distinct().collect()}
        if not masks:
            return reduce(DataFrame.union, final_buckets)


def _refine_mask(mask: int, radius: int) -> list[int]:
    """Split the unset bits of `mask` into radius + 1 blocks and return `mask` extended by each block."""
    unset_bits = np.array([bit for bit in range(64) if not mask >> bit & 1], np.int64)
    return [
        mask | int(np.bitwise_or.reduce(1 << block))
        for block in np.array_split(unset_bits, radius + 1)
    ]


def _long_literal(value: int) -> Column:
    return lit(value).cast("long")


def _build_trees(shards: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in shards:
        for row in range(len(batch)):
            tree = build_tree(batch["fingerprints"][row].values.to_numpy())
            yield pa.record_batch(
                {
                    "shard": batch["shard"][row : row + 1],
                    "nodes": [tree.fingerprints],
                    "edges": [tree.edges],
                }
            )


def _search_trees(
    searches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Search each tree for its query fingerprints and reduce the matches to at most one edge per node."""
    for batch in searches:
        for search in zip(*batch.columns, strict=True):
            queries, nodes, edges = (field.values.to_numpy() for field in search)
            order = np.argsort(nodes)
            query_nodes = order[np.searchsorted(nodes, queries, sorter=order)]
            roots = np.arange(len(nodes))
            for query_indices, matched_nodes in search_tree(
                BkTree(nodes, edges), queries, radius
            ):
                _union_sets(roots, query_nodes[query_indices], matched_nodes)
            non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
            yield pa.record_batch(
                {"fingerprint": nodes[non_roots], "linked": nodes[roots[non_roots]]}
            )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the sets of each pair in place, using union-find with full path compression."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
