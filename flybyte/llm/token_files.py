"""Write and read compressed token id files in document order.

A dataset is a folder with two Parquet tables. `blocks` has one row per range-coded block of whole
documents; its files are the dataset's parts, in ascending `doc_id` order. `parts` stores the starting
token offset of each part. It is written last, so its presence marks the dataset as complete.
"""

import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, zeroifnull

from flybyte.llm.arrays import (
    bounded_slices,
    flatten_lists,
    list_array,
    lengths_to_offsets,
)
from flybyte.llm.byte_bpe import ByteBpe
from flybyte.llm.corpus import document_id, utf8_text
from flybyte.llm.range_coder import CorruptBlockError, decode_block, encode_block
from flybyte.llm.tasks import CachedBroadcast, slice_text_batches
from flybyte.operators.ordered import preceding_rows_window

BLOCK_IDS = 4_000_000

_BLOCKS = "part int, ids_before long, n_ids long, doc_ids array<long>, lengths array<long>, block binary"
_PARTS = "part int, part_start long"
_DOCUMENTS = "doc_id long, start long, n_tokens long, ids_crc32 long"
_OUTPUT_BATCH_IDS = 1 << 20

# Rows are megabytes in size, so Parquet must check its buffers after every row instead of every 100.
_BLOCK_OPTIONS = {
    "parquet.block.size": 32 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    block_ids: int = BLOCK_IDS,
) -> None:
    """Tokenize every text, append `end_id`, and write a new dataset to the shared `folder`.

    A block is flushed once it reaches `block_ids` tokens; documents are never split across blocks. A null or
    empty text produces only `end_id`. Every row is written, sorted by document id (nulls first) with ties
    broken by the CRC-32 of the text. Other columns are ignored. An empty corpus produces an empty dataset.
    A long text uses about 20x its size in a single task's memory.
    """
    spark = docs.sparkSession
    tokenizer = CachedBroadcast(spark, ByteBpe(tokenizer_path))
    texts = docs.select(document_id(), utf8_text().alias("text"))
    # The checksum lets range partitioning split a heavily duplicated id across partitions.
    sort_keys = ["doc_id", crc32("text")]
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    encode = partial(
        _encode_part, tokenizer=tokenizer, end_id=end_id, block_ids=block_ids
    )
    sorted_texts.mapInArrow(encode, _BLOCKS).write.options(**_BLOCK_OPTIONS).parquet(
        f"{folder}/blocks"
    )

    part_sizes = (
        _read_blocks(spark, folder).groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    )
    part_start = zeroifnull(F.sum("n_ids").over(preceding_rows_window((), ["part"])))
    part_sizes.select("part", part_start.alias("part_start")).write.parquet(
        f"{folder}/parts"
    )


def read_token_files(
    spark: SparkSession, folder: str, with_ids: bool = True
) -> DataFrame:
    """Return one row per document: `doc_id`, `start`, `n_tokens`, `ids_crc32` and optionally `ids`.

    `start` is the document's global token offset. `ids_crc32` is the CRC-32 of the decoded ids as
    little-endian 32-bit integers. Every block is decoded and validated; a corrupt block fails the job.
    """
    # Small enough to broadcast: one row per write task.
    parts = broadcast(spark.read.schema(_PARTS).parquet(f"{folder}/parts"))
    blocks = (
        _read_blocks(spark, folder)
        .join(parts, "part")
        .select(
            (col("part_start") + col("ids_before")).alias("start"),
            "doc_ids",
            "lengths",
            "block",
        )
    )
    schema = f"{_DOCUMENTS}, ids array<int>" if with_ids else _DOCUMENTS
    return blocks.mapInArrow(partial(_decode_blocks, with_ids=with_ids), schema)


def _read_blocks(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_BLOCKS).parquet(f"{folder}/blocks")


def _encode_part(
    batches: Iterable[pa.RecordBatch],
    tokenizer: CachedBroadcast,
    end_id: int,
    block_ids: int,
) -> Iterator[pa.RecordBatch]:
    token_offset = 0
    for documents in _group_into_blocks(
        _tokenize(batches, tokenizer, end_id), block_ids
    ):
        ids, offsets = flatten_lists(documents["ids"])
        yield pa.record_batch(
            {
                "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                "ids_before": [token_offset],
                "n_ids": [len(ids)],
                "doc_ids": list_array(
                    documents["doc_id"].combine_chunks(), [0, len(documents)]
                ),
                "lengths": [np.diff(offsets)],
                "block": [encode_block(ids)],
            }
        )
        token_offset += len(ids)


def _tokenize(
    batches: Iterable[pa.RecordBatch], tokenizer: CachedBroadcast, end_id: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        ids, offsets = tokenizer.get().encode(batch["text"])
        terminated_ids = list_array(
            np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "ids": terminated_ids})


def _group_into_blocks(
    batches: Iterable[pa.RecordBatch], block_ids: int
) -> Iterator[pa.Table]:
    """Group whole documents into blocks, flushing each block once it has at least `block_ids` tokens."""
    buffer, capacity_left = [], block_ids
    for batch in batches:
        while len(batch):
            cumulative_lengths = np.cumsum(batch["ids"].value_lengths())
            n_docs = min(
                len(batch), int(np.searchsorted(cumulative_lengths, capacity_left)) + 1
            )
            buffer.append(batch[:n_docs])
            batch = batch[n_docs:]
            capacity_left = capacity_left - cumulative_lengths[n_docs - 1]
            if capacity_left <= 0:
                yield pa.Table.from_batches(buffer)
                buffer, capacity_left = [], block_ids
    if buffer:
        yield pa.Table.from_batches(buffer)


def _decode_blocks(
    batches: Iterable[pa.RecordBatch], with_ids: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, doc_ids, stored_lengths, block in zip(*batch.columns, strict=True):
            ids, lengths = decode_block(block.as_py()), stored_lengths.values.to_numpy()
            offsets = lengths_to_offsets(lengths)
            if offsets[-1] != len(ids):
                raise CorruptBlockError(
                    "the document lengths don't add up to the block's ids"
                )
            documents = pa.record_batch(
                {
                    "doc_id": doc_ids.values,
                    "start": offsets[:-1] + start.as_py(),
                    "n_tokens": lengths,
                    "ids_crc32": [
                        zlib.crc32(ids[begin:end])
                        for begin, end in pairwise(offsets.tolist())
                    ],
                    **(
                        {"ids": list_array(ids.astype(np.int32), offsets)}
                        if with_ids
                        else {}
                    ),
                }
            )
            yield from (
                documents[row_slice]
                for row_slice in bounded_slices(lengths, _OUTPUT_BATCH_IDS)
            )
