"""Five-stage pipeline that converts raw documents to token ids for training.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` contains the `documents`, `labels` and
`benchmark` tables. All stages except the last preserve their input columns. Handling of null ids,
duplicate rows, long texts and empty tables is defined by each stage's operator.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, struct, when

from flybyte.llm.corpus import unpack_result
from flybyte.llm.decontamination import drop_contaminated
from flybyte.llm.line_dedup import remove_repeated_lines
from flybyte.llm.quality import fit_quality_model, keep_selected
from flybyte.llm.queries import (
    PIECE_MODEL_FILE,
    read_ratings,
    read_table,
    tokenizer_path,
)
from flybyte.llm.sentence_pieces import encode_pieces
from flybyte.llm.simhash import drop_edited_near_duplicates
from flybyte.llm.tasks import limit_arrow_batches
from flybyte.sources.scratch import new_scratch_path


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents classified as high quality and non-toxic. Null and empty texts are dropped."""
    limit_arrow_batches(spark)
    return keep_selected(docs, fit_quality_model(docs, read_ratings(spark, sf_dir)))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line sequences and recompute `n_chars` for modified documents.

    Documents left blank by deduplication are dropped. Already empty documents pass through unchanged.
    """
    limit_arrow_batches(spark)
    deduped_df = remove_repeated_lines(
        docs.select("doc_id", "text", struct("*").alias("original"))
    )
    is_unchanged = col("n_lines_removed") == 0
    updated_row = col("original").withField("text", col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    return (
        deduped_df.filter(is_unchanged | col("text").rlike(r"\S"))
        .select(when(is_unchanged, col("original")).otherwise(updated_row).alias("row"))
        .select("row.*")
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (3-word SimHash, Hamming distance <= 2).

    Line deduplication can make near-duplicates diverge, so compare the original texts, then the current ones.
    """
    limit_arrow_batches(spark)
    original_docs = read_table(spark, sf_dir, "documents")
    return drop_edited_near_duplicates(
        docs, original_docs, shingle_words=3, max_distance=2
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Documents with no words are kept."""
    limit_arrow_batches(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with its SentencePiece `ids` (including EOS), `n_tokens` and `round_trips`.

    `round_trips` is true if decoding reproduces the text, treating null as empty. No rows are dropped.
    Existing columns with any of those three names are overwritten.
    """
    limit_arrow_batches(spark)
    input_df = docs.select(struct("*").alias("row"), "text")
    encoded_df = encode_pieces(
        input_df, tokenizer_path(PIECE_MODEL_FILE), with_decoded=True
    )
    result = struct(
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        (col("decoded") == coalesce("text", lit(""))).alias("round_trips"),
    )
    return unpack_result(encoded_df.select("row", result.alias("result"))).drop("text")


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, checkpointing each stage's output to Parquet."""
    checkpoint_dir = new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{checkpoint_dir}/{name}")
        docs = spark.read.parquet(f"{checkpoint_dir}/{name}")
    return docs
