"""Approximate maximum inner product search (MIPS) over learned partitions.

Indexed vectors and queries both have `vec_id` and `embedding` columns. A row is dropped if its id is null,
or its vector is null, is all zeros, differs from the most common dimension, or has a null or non-finite
component. Rows are deduplicated by id, keeping the lexicographically smallest vector. Other columns are
ignored, and the result is empty if either input is empty.
"""

import logging
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    forall,
    greatest,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from flybyte.llm.arrays import (
    binary_array,
    bounded_slices,
    flatten_lists,
    list_array,
    lengths_to_offsets,
    rank_within_groups,
)
from flybyte.llm.learned_partitions import Router, l2_normalize, fit_router
from flybyte.llm.tasks import sliced_udf
from flybyte.sources.scratch import materialize

log = logging.getLogger(__name__)

SAMPLE_ROWS = 10_000
MIN_PARTITIONS = 64
PARTITION_ROWS = 20_000
TARGET_RECALL = 0.96
CALIBRATION_QUERIES = 256
BLOCK_VALUES = 1 << 21
MAX_ROUTER_BYTES = 512 << 20

_MIN_SAMPLE_PER_PARTITION = 16
_SCORES_PER_PASS = 1 << 20
_HITS_SCHEMA = "query_id long, vec_id long, score double, partition int"


@dataclass(frozen=True)
class PartitionIndex:
    """A vector index that assigns each vector to the router's most probable partition."""

    rows: DataFrame
    router: Router
    sizes: np.ndarray

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        n_partitions: int | None = None,
        sample_rows: int = SAMPLE_ROWS,
        seed: int = 42,
    ) -> "PartitionIndex":
        """Learn the partitions from a deterministic sample of at most `sample_rows`, and index every row.

        Defaults to one partition per `PARTITION_ROWS` rows, and at least `MIN_PARTITIONS` if the sample
        allows. The count is rounded down to a power of two. If one sample can't support that many, partitions
        are split recursively, each using its own sample, until the count is reached. Raises `ValueError` if
        the vectors are too few or too similar for an explicit `n_partitions`.
        """
        valid_df = _filter_valid_vectors(vectors)
        sample = _sample_rows(valid_df, sample_rows, seed)["embedding"]
        dimension = (
            int(
                np.bincount(np.diff(flatten_lists(sample)[1]), minlength=2)[1:].argmax()
            )
            + 1
        )
        n_rows, n_mismatched = valid_df.agg(
            count("*"), count_if(size("embedding") != dimension)
        ).first()
        if n_mismatched:
            log.warning(
                "%d vectors don't have %d components and are left out",
                n_mismatched,
                dimension,
            )
        n_required = 1 << _bisection_depth(n_partitions or n_rows // PARTITION_ROWS)
        if 2 * n_required * dimension * np.float32().nbytes > MAX_ROUTER_BYTES:
            raise ValueError(
                f"a router to {n_required} partitions is too large for the tasks; ask for fewer"
            )

        router = _fit_router_on_sample(
            sample,
            dimension,
            _bisection_depth(n_partitions or max(n_required, MIN_PARTITIONS)),
            seed,
        )
        index = cls._placed(_deduplicate_by_id(valid_df, dimension), router)
        while len(index.sizes) < n_required:
            router = index.router.refined(
                index._inner_routers(n_required, sample_rows, seed)
            )
            if router.n_partitions == len(index.sizes):
                message = f"the vectors allow only {router.n_partitions} of {n_required} partitions"
                if n_partitions:
                    raise ValueError(message)
                log.warning(message)
                break
            index = cls._placed(index.rows, router)
        return index

    @classmethod
    def _placed(cls, rows: DataFrame, router: Router) -> "PartitionIndex":
        def assign_partitions(embeddings: pa.Array) -> pa.Array:
            return pa.array(
                router.place(l2_normalize(_to_matrix(embeddings))), pa.int32()
            )

        rows = materialize(
            rows.withColumn(
                "partition", sliced_udf(assign_partitions, "int")("embedding")
            )
        )
        return cls(rows, router, _count_by_partition(rows, router))

    def _inner_routers(
        self, n_required: int, sample_rows: int, seed: int
    ) -> Iterator[Router]:
        """Yield a sub-router per partition for its share of `n_required`, fitted on about `sample_rows` rows."""
        dimension = len(self.router.weights)
        sizes = self.sizes
        depths = np.ceil(
            np.log2((sizes * n_required / max(sizes.sum(), 1)).clip(1))
        ).astype(int)

        def fit_subrouter(rows: pa.Table) -> pa.Table:
            partition = rows["partition"][:1]
            weights, biases, _ = _fit_router_on_sample(
                rows["embedding"], dimension, int(depths[partition[0].as_py()]), seed
            )
            return pa.table(
                {
                    "partition": partition,
                    "values": [np.float32(np.append(weights, biases))],
                }
            )

        sample_key = pmod(
            xxhash64("vec_id", lit(seed)), lit(sizes.tolist())[col("partition")]
        )
        samples = self.rows.filter(sample_key < sample_rows).groupBy("partition")
        fitted = samples.applyInArrow(
            fit_subrouter, "partition int, values array<float>"
        ).toArrow()
        router_params = dict(
            zip(
                fitted["partition"].to_pylist(),
                fitted["values"].to_numpy(),
                strict=True,
            )
        )
        for partition in range(len(sizes)):
            params = router_params.get(
                partition, np.zeros(dimension + 1, np.float32)
            ).reshape(dimension + 1, -1)
            yield Router(params[:-1], params[-1])

    def recall_curve(
        self, queries: DataFrame, k: int, n_queries: int = CALIBRATION_QUERIES
    ) -> np.ndarray:
        """Estimate recall@k for 1, 2, ... probes against a brute-force search for a sample of the queries."""
        sample = _sample_rows(self._prepared(queries), n_queries, seed=0)
        ground_truth = _top_k(
            self.rows.mapInArrow(partial(_scan, queries=sample, k=k), _HITS_SCHEMA), k
        ).toArrow()
        if not len(ground_truth):
            return np.ones(len(self.sizes))
        ids = sample["vec_id"].to_numpy()
        query_idx = np.argsort(ids)[
            np.searchsorted(np.sort(ids), ground_truth["query_id"].to_numpy())
        ]
        ranks = np.argsort(_rank_partitions(self.router, sample["embedding"]), axis=1)
        probe_ranks = ranks[query_idx, ground_truth["partition"].to_numpy()]
        return np.cumsum(np.bincount(probe_ranks, minlength=len(self.sizes))) / len(
            ground_truth
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        n_probes: int | None = None,
        target_recall: float = TARGET_RECALL,
        block_values: int = BLOCK_VALUES,
    ) -> DataFrame:
        """Return the top `k` matches per query as `query_id`, 1-based `rank`, `vec_id` and `score`.

        Self-matches are excluded. The score is the double-precision inner product, and ties go to the smaller
        id. Each query probes its `n_probes` most probable partitions, or more if these hold too few rows.
        `n_probes` defaults to the smallest number that reaches `target_recall` on `recall_curve`.

        To handle skew, each partition's rows and queries are joined in blocks of about `block_values`
        components each, which spreads a large partition across tasks.
        """
        if n_probes is None:
            recalls = self.recall_curve(queries, k)
            n_probes = min(
                int(np.searchsorted(recalls, target_recall)) + 1, len(recalls)
            )
            log.info(
                "%d of %d partitions give recall %.3f",
                n_probes,
                len(recalls),
                recalls[n_probes - 1],
            )
        route = partial(
            _route, router=self.router, sizes=self.sizes, n_probes=n_probes, k=k
        )
        routed_df = materialize(
            self._prepared(queries).withColumn(
                "probed", sliced_udf(route, "array<int>")("embedding")
            )
        )
        probes_df = routed_df.select(
            "vec_id", "embedding", explode("probed").alias("partition")
        )
        rows_per_block = max(1, block_values // len(self.router.weights))
        n_row_blocks, n_query_blocks = (
            lit((counts // rows_per_block + 1).tolist())[col("partition")]
            for counts in (self.sizes, _count_by_partition(probes_df, self.router))
        )
        join_keys = ["partition", "row_block", "query_block"]
        query_groups = _replicate_for_block_join(
            probes_df, "query_block", n_query_blocks, "row_block", n_row_blocks
        ).groupBy(*join_keys)
        row_groups = _replicate_for_block_join(
            self.rows, "row_block", n_row_blocks, "query_block", n_query_blocks
        ).groupBy(*join_keys)
        hits_df = query_groups.cogroup(row_groups).applyInArrow(
            lambda query_block, rows: _rerank(query_block, rows, k), _HITS_SCHEMA
        )
        return _top_k(hits_df, k).select("query_id", "rank", "vec_id", "score")

    def _prepared(self, queries: DataFrame) -> DataFrame:
        return _deduplicate_by_id(
            _filter_valid_vectors(queries), len(self.router.weights)
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_float32 = vectors.schema["embedding"].dataType.simpleString() == "array<float>"
    embedding = (
        col("embedding") if is_float32 else col("embedding").cast("array<double>")
    )
    # NaN sorts above infinity, so checking the min and max catches any non-finite component.
    magnitude = greatest(array_max("embedding"), -array_min("embedding"))
    return (
        vectors.select(col("vec_id").cast("long"), embedding)
        .filter(
            col("vec_id").isNotNull() & (magnitude > 0) & (magnitude < float("inf"))
        )
        .filter(forall("embedding", isnotnull))
    )


def _deduplicate_by_id(valid_df: DataFrame, dimension: int) -> DataFrame:
    matching_dim_df = valid_df.filter(size("embedding") == dimension)
    return matching_dim_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _sample_rows(rows: DataFrame, limit: int, seed: int) -> pa.Table:
    """Collect the first `limit` rows in hash order. Ids are sampled first to reduce vector data transfer."""
    sample_key = xxhash64("vec_id", lit(seed))
    sample_df = rows.join(
        broadcast(rows.select("vec_id").orderBy(sample_key).limit(limit)),
        "vec_id",
        "left_semi",
    )
    return sample_df.orderBy(sample_key, "embedding").limit(limit).toArrow()


def _bisection_depth(n_partitions: int) -> int:
    """Return the greatest bisection depth that yields at most `n_partitions` partitions."""
    return max(n_partitions, 1).bit_length() - 1


def _fit_router_on_sample(
    embeddings: pa.ChunkedArray, dimension: int, depth: int, seed: int
) -> Router:
    """Fit a router with 2 ** `depth` partitions, or as many as the sample's distinct vectors support."""
    values, offsets = flatten_lists(embeddings)
    lengths = np.diff(offsets)
    sample = np.unique(
        values[np.repeat(lengths == dimension, lengths)].reshape(-1, dimension), axis=0
    )
    return fit_router(
        sample,
        min(depth, _bisection_depth(len(sample) // _MIN_SAMPLE_PER_PARTITION)),
        seed,
    )


def _count_by_partition(rows: DataFrame, router: Router) -> np.ndarray:
    counts = dict(rows.groupBy("partition").count().collect())
    return np.array(
        [counts.get(partition, 0) for partition in range(router.n_partitions)]
    )


def _replicate_for_block_join(
    rows: DataFrame,
    block_col: str,
    n_blocks: Column,
    other_block_col: str,
    n_other_blocks: Column,
) -> DataFrame:
    """Hash each row to one block on its side of the join, and replicate it for every block on the other."""
    blocked_df = rows.withColumn(block_col, pmod(F.hash("vec_id"), n_blocks))
    return blocked_df.withColumn(
        other_block_col, explode(sequence(lit(0), n_other_blocks - 1))
    )


def _top_k(hits_df: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits_df.withColumn("rank", rank).filter(col("rank") <= k)


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return flatten_lists(embeddings)[0].astype(float).reshape(len(embeddings), -1)


def _rank_partitions(
    router: Router, embeddings: pa.Array | pa.ChunkedArray
) -> np.ndarray:
    return np.argsort(
        -router.log_probabilities(l2_normalize(_to_matrix(embeddings))),
        axis=1,
        kind="stable",
    )


def _route(
    embeddings: pa.Array, router: Router, sizes: np.ndarray, n_probes: int, k: int
) -> pa.Array:
    probe_lists = []
    for batch in bounded_slices(np.full(len(embeddings), len(sizes)), _SCORES_PER_PASS):
        order = _rank_partitions(router, embeddings[batch])
        preceding_rows = sizes[order].cumsum(axis=1) - sizes[order]
        is_probed = ((np.arange(len(sizes)) < n_probes) | (preceding_rows <= k)) & (
            sizes[order] > 0
        )
        probe_lists.append(
            list_array(
                order[is_probed].astype(np.int32),
                lengths_to_offsets(is_probed.sum(axis=1)),
            )
        )
    return pa.concat_arrays(probe_lists)


def _scan(
    batches: Iterable[pa.RecordBatch], queries: pa.Table, k: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _rerank(queries, pa.table(batch), k).to_batches()


def _rerank(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """Return the exact top `k` matches in `rows` for each query."""
    rows = _cap_duplicate_vectors(rows, k + 1)
    query_ids = queries["vec_id"].to_numpy()
    row_ids = rows["vec_id"].to_numpy()
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(queries) and len(rows):
        query_matrix = _to_matrix(queries["embedding"])
        row_matrix = _to_matrix(rows["embedding"])
        for batch in bounded_slices(
            np.full(len(query_matrix), len(row_matrix)), _SCORES_PER_PASS
        ):
            query_idx, row_idx, scores = _top_k_candidates(
                query_matrix[batch], row_matrix, query_ids[batch, None] != row_ids, k
            )
            order = np.lexsort((row_ids[row_idx], -scores, query_idx))
            top_idx = order[
                np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k
            ]
            results.append(
                (query_idx[top_idx] + batch.start, row_idx[top_idx], scores[top_idx])
            )
    query_idx, row_idx, scores = map(np.concatenate, zip(*results, strict=True))
    hits = {
        "query_id": query_ids[query_idx],
        "vec_id": row_ids[row_idx],
        "score": scores,
    }
    return pa.table(hits | {"partition": rows["partition"].to_numpy()[row_idx]})


def _cap_duplicate_vectors(rows: pa.Table, limit: int) -> pa.Table:
    """Keep the `limit` smallest ids per distinct vector. Duplicates always tie, so the rest can't be top-k."""
    if len(rows) <= limit:
        return rows
    values, offsets = flatten_lists(rows["embedding"])
    vectors = binary_array(
        values.view(np.uint8), offsets * values.itemsize
    ).dictionary_encode()
    return rows.filter(
        rank_within_groups(vectors.indices.to_numpy(), rows["vec_id"].to_numpy())
        < limit
    )


def _top_k_candidates(
    query_matrix: np.ndarray, row_matrix: np.ndarray, is_eligible: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query indices, row indices and scores of the pairs that may be in a query's top `k`.

    Rounding error in a matrix product varies by position, which would break ties arbitrarily. The product
    is therefore only a prefilter, and the remaining pairs are rescored by summing in component order.
    """
    approx_scores = np.where(is_eligible, query_matrix @ row_matrix.T, -np.inf)
    kth = max(0, len(row_matrix) - k)
    error_bound = (
        4
        * row_matrix.shape[1]
        * np.finfo(float).eps
        * (np.abs(query_matrix) @ np.abs(row_matrix).max(axis=0))
    )
    cutoffs = np.partition(approx_scores, kth, axis=1)[:, kth] - error_bound
    query_idx, row_idx = np.nonzero(is_eligible & ~(approx_scores < cutoffs[:, None]))
    scores = np.zeros(len(query_idx))
    for query_values, row_values in zip(query_matrix.T, row_matrix.T, strict=True):
        scores += query_values[query_idx] * row_values[row_idx]
    return query_idx, row_idx, scores
