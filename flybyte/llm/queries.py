"""Predefined corpus queries. Each takes `(spark, data_dir)` and applies one operator to a whole table.

Tokenizer files are loaded from the directory set in the `TOKENIZER_DIR` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    when,
)

from flybyte.llm.byte_bpe import ByteBpe
from flybyte.llm.corpus import utf8_text
from flybyte.llm.decontamination import compute_contamination
from flybyte.llm.digests import digest_sorted_values
from flybyte.llm.licenses import scan_licenses
from flybyte.llm.line_dedup import remove_repeated_lines
from flybyte.llm.minhash import minhash_groups
from flybyte.llm.minmax_signatures import MinMaxScheme
from flybyte.llm.neighbours import PartitionIndex
from flybyte.llm.piece_model import PieceModel
from flybyte.llm.prefix_trie import build_prefix_trie
from flybyte.llm.quality import fit_quality_model, score_document_quality
from flybyte.llm.sentence_pieces import encode_pieces
from flybyte.llm.sharding import assign_shards
from flybyte.llm.simhash import near_duplicate_groups
from flybyte.llm.token_alignment import align_tokenizers
from flybyte.llm.token_files import read_token_files, write_token_files
from flybyte.llm.token_overlaps import TokenizerSpec, TokenizerPair
from flybyte.sources.scratch import new_scratch_path
from flybyte.sources.tables import repartition_for_parallelism

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"

_END_ID = 2
_N_SHARDS = 40
_RECORD_OVERHEAD_BYTES = 16
_N_NEIGHBOURS = 20
_QUERY_EVERY = 20
_QUERY_STRIDE = 3
_MINHASH_PERCENT = 85


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table: `documents`, `labels`, `benchmark`, `embeddings` or `conversations`."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels as grades from 0 to 2: one point for writing quality and one for being non-toxic."""
    grade = col("quality") + 1 - col("toxic")
    return read_table(spark, data_dir, "labels").select("doc_id", grade.alias("grade"))


def tokenizer_path(file_name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder` (default: `TOKENIZER_DIR`). Only the driver needs access."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as range-coded token files and return the result of reading them back."""
    folder = new_scratch_path(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    write_token_files(docs, folder, tokenizer_path(BYTE_BPE_FILE), _END_ID)
    return read_token_files(spark, folder, with_ids=False)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding, excluding self-matches."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % _QUERY_EVERY == 0)
    return PartitionIndex.build(embeddings).search(queries, _N_NEIGHBOURS)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of lines and return each document's remaining text and removed line count."""
    return remove_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses each document mentions or quotes, with the coverage and span of every match."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    license_ids = sort_array(array_distinct("licenses.license"))
    return scanned.select("doc_id", license_ids.alias("license_ids"), "licenses")


def sentence_piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and report the token count and digests of the ids and decoded text."""
    docs = repartition_for_parallelism(
        read_table(spark, data_dir, "documents"), "doc_id"
    )
    return encode_pieces(
        docs, tokenizer_path(PIECE_MODEL_FILE), with_decoded=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        _hash_array(col("ids"), " ").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap, number of matched items and contamination flag."""
    report = compute_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _hash_array(col("item_ids"), ",").alias("items_sha256"),
        "contaminated",
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum, shard and slot. Row counts of the 40 shards differ by at most one."""
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(utf8_text()).cast("long") + _RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(utf8_text()).alias("text_crc32"),
    )
    return assign_shards(records, _N_SHARDS, key=col("doc_id")).select(
        *records.columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quality model on the labelled documents, then score every document and flag those to keep."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_quality_model(docs, read_ratings(spark, data_dir))
    return score_document_quality(
        repartition_for_parallelism(docs, "doc_id"), model
    ).drop("text")


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 3-word shingle count and the smallest id in its connected component at 85% similarity."""
    docs = read_table(spark, data_dir, "documents")
    return minhash_groups(docs, _QUERY_STRIDE, MinMaxScheme(_MINHASH_PERCENT))


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level BPE and SentencePiece tokens, with a digest of the alignment groups."""
    tokenizers = TokenizerPair(
        TokenizerSpec(
            ByteBpe(tokenizer_path(BYTE_BPE_FILE), specials_as_text=True),
            adds_space=False,
        ),
        TokenizerSpec(PieceModel(tokenizer_path(PIECE_MODEL_FILE)), adds_space=True),
    )
    alignment = align_tokenizers(
        read_table(spark, data_dir, "documents"),
        tokenizers,
        groups_as=lambda groups: when(groups != "", sha2(groups, 256)).otherwise(""),
    )
    return alignment.documents.withColumnRenamed("groups", "groups_sha256")


def prefix_report(turns: DataFrame, branches: DataFrame | None = None) -> DataFrame:
    """Report the metrics of each `build_prefix_trie` node, with a digest of the conversation ids ending there."""
    trie = build_prefix_trie(turns, branches)
    node_keys = ["conv_id", "depth"]
    digests = digest_sorted_values(trie.ends, node_keys, "member_id", "ends_sha256")
    report = trie.nodes.drop("source_conv_id", "source_turn").join(
        digests, node_keys, "left"
    )
    return report.withColumn("ends_sha256", coalesce("ends_sha256", sha2(lit(""), 256)))


def _hash_array(values: Column, separator: str) -> Column:
    return sha2(array_join(values.cast("array<string>"), separator), 256)
