"""Near-duplicate detection by Jaccard similarity, using LSH banding over min-max hash signatures.

Identical shingle sets are deduplicated to one node, and nodes that share a band share a bucket. Buckets are
never expanded into all pairs. Instead, each round picks a few members as pivots, compares them with members
of other components, and then removes them. A bucket is resolved once its remaining members belong to one
component, which takes a single pivot for a group of near-duplicates.

Texts that share only boilerplate also produce skewed buckets, which no pivot can merge. Their members are
rebucketed by their rarest shingles (prefix filtering), since any two similar sets share at least one.
"""

from collections.abc import Callable
from functools import partial
from itertools import pairwise
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from flybyte.llm.arrays import list_array
from flybyte.llm.components import connected_components
from flybyte.llm.corpus import document_id, document_key, utf8_text
from flybyte.llm.minmax_signatures import MinMaxScheme
from flybyte.llm.shingles import build_shingle_sets
from flybyte.llm.tasks import sliced_udf
from flybyte.operators.bloom import BloomFilter
from flybyte.operators.keyed import keep_first, skew_aware_join
from flybyte.sources.scratch import materialize, materialize_with_count

SHINGLE_WORDS = 5
MIN_PERCENT = 80
SKEWED_BUCKET_SIZE = 32

_PIVOT_GROWTH = 32
_GRID_CELL_COLUMNS = ["bucket", "row", "column"]
_CELL_SIDE = 128
_SHINGLES_PER_CELL = 1 << 19
_SIGNATURE_TYPE = (
    "struct<digest:binary,size:long,buckets:array<long>,sketch:array<long>>"
)
# `reach` is an upper bound on the overlap between two members whose first shared bucket is this one.
_MEMBER_COLUMNS = ("node", "component", "size", "reach", "sketch")


def minhash_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    scheme: MinMaxScheme = MinMaxScheme(MIN_PERCENT),
    skew_threshold: int = SKEWED_BUCKET_SIZE,
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` per input row.

    Documents are linked if their sets from `shingles.build_shingle_sets` meet the scheme's similarity
    threshold, and every link is verified on the full sets. `component_id` is the smallest id in the connected
    component, and rows with that id are marked `kept`. Buckets with more than `skew_threshold` members are
    rebucketed, which affects performance but not results.

    Null, empty and blank texts have no shingles and no links. Long texts are not truncated and need about
    20 times their size in a single task's memory. Rows are linked by text only, so duplicate rows get
    identical results and sharing an id creates no link. A row with a null id is never kept and never supplies
    a component's id. Other columns are ignored, and an empty corpus returns no rows.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    signature_udf = sliced_udf(
        partial(_compute_signatures, shingle_words=shingle_words, scheme=scheme),
        _SIGNATURE_TYPE,
    )
    hashed_docs = docs.select(
        document_id(),
        document_key().alias("key"),
        signature_udf(utf8_text()).alias("signed"),
    )
    signatures = materialize(hashed_docs.select("doc_id", "key", "signed.*"))
    nodes = materialize(
        keep_first(signatures.filter("size > 0"), ["digest"], ["key"]).withColumn(
            "node", monotonically_increasing_id()
        )
    )
    roots = _cluster_nodes(docs, nodes, shingle_words, scheme, skew_threshold)
    clustered = nodes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    labelled = skew_aware_join(
        clustered, clustered.groupBy("root").agg(F.min("doc_id").alias("least")), "root"
    )
    component_id = coalesce("least", "doc_id")
    return skew_aware_join(
        signatures, labelled.select("digest", "least"), "digest"
    ).select(
        "doc_id",
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        (col("doc_id") == component_id).eqNullSafe(True).alias("kept"),
    )


def _cluster_nodes(
    docs: DataFrame,
    nodes: DataFrame,
    shingle_words: int,
    scheme: MinMaxScheme,
    skew_threshold: int,
) -> DataFrame:
    """Return `(node, root)` for every linked node, excluding the roots themselves."""
    postings = nodes.select("node", explode("buckets").alias("bucket"))
    bucket_stats = postings.groupBy("bucket").agg(
        F.min("node").alias("first"), count("*").alias("n_members")
    )
    collisions = materialize(
        skew_aware_join(
            postings, bucket_stats.filter("n_members > 1"), "bucket", "inner"
        )
    )
    candidates, n_candidates = materialize_with_count(
        nodes.join(collisions.select("node").distinct(), "node").select(
            "node", "key", "size", "sketch"
        )
    )
    texts = materialize(_fetch_candidate_texts(docs, candidates, n_candidates))

    members = collisions.join(candidates, "node").withColumns(
        {
            "component": col("node"),
            "reach": col("size"),
            "is_pivot": col("node") == col("first"),
        }
    )
    roots = nodes.select("node", col("node").alias("root")).limit(0)
    n_pivots = 1
    while True:
        edges = _confirmed(
            _pivot_pairs(members, n_pivots, scheme),
            texts,
            shingle_words,
            scheme.min_percent,
        )
        roots = connected_components(edges.union(roots))
        members, max_bucket_size = _unresolved_buckets(
            members.filter(~col("is_pivot")), roots
        )
        if n_pivots == 1 and max_bucket_size > skew_threshold:
            is_skewed = col("n_members") > skew_threshold
            rebucketed = _rebucket_by_rare_shingles(
                members.filter(is_skewed), texts, shingle_words, scheme.min_percent
            )
            non_skewed = members.filter(~is_skewed).select(*rebucketed.columns)
            members, max_bucket_size = _unresolved_buckets(
                non_skewed.union(rebucketed), roots
            )
        if not max_bucket_size:
            return roots
        n_pivots *= _PIVOT_GROWTH
        members = members.withColumn("is_pivot", _is_pivot(n_pivots))


def _fetch_candidate_texts(
    docs: DataFrame, candidates: DataFrame, n_candidates: int
) -> DataFrame:
    """Return one text per candidate node. A Bloom filter keeps nearly all other texts out of the shuffle."""
    keyed_docs = docs.select(document_key().alias("key"), utf8_text().alias("text"))
    prefiltered = BloomFilter.of(candidates.select("key"), n_candidates).passing(
        keyed_docs
    )
    return (
        prefiltered.dropDuplicates(["key"])
        .join(candidates, "key")
        .select("node", "text")
    )


def _unresolved_buckets(members: DataFrame, roots: DataFrame) -> tuple[DataFrame, int]:
    """Return the members of buckets that span multiple components, and the size of the largest such bucket."""
    labelled = materialize(
        members.join(roots, "node", "left")
        .withColumn("component", coalesce("root", "node"))
        .select("bucket", *_MEMBER_COLUMNS)
    )
    bucket_stats = (
        labelled.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("n_members"),
            (F.sum("count") - F.max("count")).alias("n_outsiders"),
            F.max(struct("count", "component"))["component"].alias("main_component"),
        )
    )
    unresolved = skew_aware_join(
        labelled, bucket_stats.filter("n_outsiders > 0"), "bucket", "inner"
    )
    return materialize_with_count(unresolved, F.max("n_members"))


def _is_pivot(n_pivots: int) -> Column:
    """Sample about `n_pivots` members outside each bucket's largest component, consistently across buckets."""
    is_sampled = (
        pmod(xxhash64("node"), lit(2**40)) / 2**40 * col("n_outsiders") < n_pivots
    )
    return is_sampled & (col("component") != col("main_component"))


def _pivot_pairs(members: DataFrame, n_pivots: int, scheme: MinMaxScheme) -> DataFrame:
    """Pair pivots with members of other components, pruning candidates by set size and sketch.

    Each bucket's join is partitioned into a grid to limit the number of pivots and members per task.
    """
    n_rows = F.ceil(col("n_members") / _CELL_SIDE)
    n_columns = least(n_rows, lit(ceil(n_pivots / _CELL_SIDE)))
    # Set the partition count explicitly, or AQE would coalesce by byte size regardless of the number of pairs.
    n_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def add_salt(
        df: DataFrame,
        alias: str,
        salt_col: str,
        n_salts: Column,
        replica_col: str,
        n_replicas: Column,
    ) -> DataFrame:
        return df.select(
            "bucket",
            pmod(F.hash("node"), n_salts).alias(salt_col),
            explode(sequence(lit(0), n_replicas - 1)).alias(replica_col),
            struct(*_MEMBER_COLUMNS).alias(alias),
        ).repartition(n_partitions, *_GRID_CELL_COLUMNS)

    salted_members = add_salt(members, "a", "row", n_rows, "column", n_columns)
    salted_pivots = add_salt(
        members.filter("is_pivot"), "b", "column", n_columns, "row", n_rows
    )
    a, b = col("a"), col("b")
    sizes = a["size"] + b["size"]
    return (
        salted_members.join(salted_pivots.hint("shuffle_hash"), _GRID_CELL_COLUMNS)
        .filter(a["component"] != b["component"])
        .filter(_is_similar(least(a["reach"], b["reach"]), sizes, scheme.min_percent))
        .filter(scheme.may_be_similar(a["sketch"], b["sketch"]))
        .select(least(a["node"], b["node"]), greatest(a["node"], b["node"]), sizes)
        .toDF("left", "right", "sizes")
        .distinct()
    )


def _confirmed(
    pairs: DataFrame, texts: DataFrame, shingle_words: int, min_percent: int
) -> DataFrame:
    """Return the pairs whose full shingle sets are similar. Texts are shuffled once per cell, not per pair."""
    cell_pairs = _assign_grid_cells(pairs)
    cell_nodes = (
        cell_pairs.select("cell", explode(array("left", "right")))
        .toDF("wanted_in", "node")
        .distinct()
    )
    verify = partial(
        _verify_pairs, shingle_words=shingle_words, min_percent=min_percent
    )
    return (
        cell_pairs.groupBy("cell")
        .cogroup(
            texts.join(cell_nodes.hint("shuffle_hash"), "node").groupBy("wanted_in")
        )
        .applyInArrow(
            lambda pair_table, text_table: verify(pair_table, text_table),
            "left long, right long",
        )
    )


def _assign_grid_cells(pairs: DataFrame) -> DataFrame:
    """Assign each (`left`, `right`) pair to a `cell` whose workload doesn't grow with the corpus.

    The two endpoints are hashed to a grid block. All pairs in a large group share a pivot, so they are skewed
    into one grid row or column. Each block is therefore subdivided according to its measured load.
    """
    pairs, n_shingles = materialize_with_count(pairs, F.sum("sizes"))
    grid_size = isqrt(n_shingles // _SHINGLES_PER_CELL) + 1
    row, column = (
        pmod(xxhash64(endpoint), lit(grid_size)) for endpoint in ("left", "right")
    )
    block_pairs = pairs.withColumn("square", row * grid_size + column)
    loads = block_pairs.groupBy("square").agg(
        F.ceil(F.sum("sizes") / _SHINGLES_PER_CELL).alias("n_cells")
    )
    cell = pmod(F.hash("left", "right"), "n_cells") * grid_size**2 + col("square")
    return materialize(
        skew_aware_join(block_pairs, loads, "square", "inner").select(
            cell.alias("cell"), "left", "right"
        )
    )


def _rebucket_by_rare_shingles(
    members: DataFrame, texts: DataFrame, shingle_words: int, min_percent: int
) -> DataFrame:
    """Rebucket nodes by prefix filtering, using each shingle that could be the rarest one a similar pair shares."""
    nodes = (
        members.select(*_MEMBER_COLUMNS).dropDuplicates(["node"]).join(texts, "node")
    )
    nodes = materialize(
        nodes.select(
            *_MEMBER_COLUMNS,
            _shingle_hashes_udf(shingle_words)("text").alias("shingles"),
        )
    )
    postings = nodes.select("node", "size", explode("shingles").alias("bucket"))
    frequencies = postings.groupBy("bucket").agg(
        count("*").alias("n_sets"), F.min("size").alias("least")
    )
    max_overlap, size = col("reach"), col("size")
    return (
        skew_aware_join(postings, frequencies.filter("n_sets > 1"), "bucket", "inner")
        .groupBy("node", "size")
        .agg(
            sort_array(
                collect_list(struct("n_sets", "bucket", "least")), asc=False
            ).alias("shared")
        )
        .select("node", "size", posexplode("shared").alias("n_commoner", "shingle"))
        .select(
            "node",
            "size",
            "shingle.*",
            (col("n_commoner") + 1).cast("long").alias("reach"),
        )
        .filter(
            _is_similar(max_overlap, size + greatest("least", max_overlap), min_percent)
        )
        .join(nodes.select("node", "component", "sketch"), "node")
        .select("bucket", *_MEMBER_COLUMNS)
    )


def _is_similar[Numbers: (Column, np.ndarray)](
    overlap: Numbers, sizes: Numbers, min_percent: int
) -> Numbers:
    return 100 * overlap >= min_percent * (sizes - overlap)


def _compute_signatures(
    texts: pa.Array, shingle_words: int, scheme: MinMaxScheme
) -> pa.Array:
    _, hashes, offsets = build_shingle_sets(texts, shingle_words)
    signatures = scheme.signatures(hashes, offsets)
    list_fields = {
        "buckets": scheme.buckets(signatures),
        "sketch": scheme.sketches(signatures),
    }
    digests = [
        xxhash.xxh3_128_digest(np.sort(hashes[start:end]))
        for start, end in pairwise(offsets)
    ]
    fields = {"digest": digests, "size": np.diff(offsets)}
    for name, matrix in list_fields.items():
        fields[name] = list_array(
            matrix.ravel(), np.arange(len(offsets)) * matrix.shape[1]
        )
    return pa.record_batch(fields).to_struct_array()


def _shingle_hashes_udf(shingle_words: int) -> Callable[[Column | str], Column]:
    def hash_shingles(texts: pa.Array) -> pa.Array:
        _, hashes, offsets = build_shingle_sets(texts, shingle_words)
        return list_array(hashes.view(np.int64), offsets)

    return sliced_udf(hash_shingles, "array<long>")


def _verify_pairs(
    pairs: pa.Table, texts: pa.Table, shingle_words: int, min_percent: int
) -> pa.Table:
    sets = build_shingle_sets(texts["text"].combine_chunks(), shingle_words)
    left, right = (
        pc.index_in(pairs[endpoint], texts["node"]).to_numpy()
        for endpoint in ("left", "right")
    )
    sizes = np.diff(sets.offsets)
    is_match = _is_similar(
        sets.overlaps(left, right), sizes[left] + sizes[right], min_percent
    )
    return pairs.select(["left", "right"]).filter(is_match)
