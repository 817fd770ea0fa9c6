"""A document quality classifier trained on graded ratings, using ordinal regression on hashed text features."""

import logging
from collections.abc import Iterable, Iterator
from dataclasses import asdict
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, size, struct, xxhash64, zeroifnull
from pyspark.sql.pandas.types import from_arrow_schema

from flybyte.llm.arrays import flatten_lists, list_array, lengths_to_offsets
from flybyte.llm.corpus import document_id, utf8_text, with_struct_fields
from flybyte.llm.ordinal import OrdinalModel, fit_ordinal
from flybyte.llm.tasks import sliced_udf
from flybyte.llm.text_features import SparseRows, extract_text_features
from flybyte.operators.ordered import preceding_rows_window

log = logging.getLogger(__name__)

MAX_EXAMPLES = 5_000
MAX_NONZEROS = 8_000_000
L1_PENALTY = 0.5

_SPARSE_VECTOR_TYPE = "struct<columns:array<int>,values:array<float>>"
_FLOAT_LIST_TYPE = pa.list_(pa.float64())
_MODEL_SCHEMA = pa.schema(
    {
        "grades": _FLOAT_LIST_TYPE,
        "thresholds": _FLOAT_LIST_TYPE,
        "features": pa.list_(pa.int64()),
        "weights": _FLOAT_LIST_TYPE,
    }
)
_PREDICTION_TYPE = "struct<quality_score:double,expected_grade:double,tail_probability:double,selected:boolean>"


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_cells: int = MAX_NONZEROS,
    penalty: float = L1_PENALTY,
) -> OrdinalModel:
    """Fit a quality model on `ratings` (`doc_id`, numeric `grade`; higher is better).

    Training runs in a single task on a deterministic sample of at most `max_examples` rated documents,
    without truncating them. Sampling stops once the total number of nonzero features reaches `max_cells`.
    Ratings without an id, a grade or a matching document are ignored. Examples are deduplicated by
    `doc_id`, keeping the lowest grade and the lexicographically smallest text. With fewer than two
    distinct grades, a warning is logged and the model accepts every text.
    """
    labels = (
        ratings.select(document_id(), col("grade").cast("double"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("grade").alias("grade"))
        .join(docs.select(document_id()), "doc_id", "left_semi")
    )
    sample_order = [xxhash64("doc_id"), "doc_id"]
    examples = (
        docs.select(document_id(), utf8_text().alias("text"))
        .join(broadcast(labels.orderBy(*sample_order).limit(max_examples)), "doc_id")
        .groupBy("doc_id", "grade")
        .agg(F.min("text").alias("text"))
        .select(
            "doc_id",
            "grade",
            sliced_udf(_extract_feature_lists, _SPARSE_VECTOR_TYPE)("text").alias(
                "cells"
            ),
        )
        .select("doc_id", "grade", "cells.*")
        .withColumn(
            "cells_before",
            zeroifnull(
                F.sum(size("columns")).over(preceding_rows_window((), sample_order))
            ),
        )
        .where(col("cells_before") < max_cells)
        .coalesce(1)
    )
    model_rows = examples.mapInArrow(
        partial(_fit_quality_model, penalty=penalty), from_arrow_schema(_MODEL_SCHEMA)
    ).collect()
    model = OrdinalModel(*model_rows[0]) if model_rows else OrdinalModel([], [], [], [])
    if len(model.grades) < 2:
        log.warning(
            "the ratings have only the grades %s, so every text will pass", model.grades
        )
    return model


def score_document_quality(
    docs: DataFrame,
    model: OrdinalModel,
    min_grade: float | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add `quality_score`, `expected_grade`, `tail_probability` and `selected`, without a shuffle.

    `tail_probability` is P(grade >= `min_grade`), where `min_grade` defaults to the highest grade. A document
    is selected if this is at least `min_probability`. Texts are never truncated; null and empty texts are
    scored without features and never selected. Rows are scored independently, regardless of their ids, and
    empty input gives empty output. `expected_grade` is null if the model has no grades. Scoring a long text
    requires about 30 times its size in task memory.
    """
    if min_grade is not None and min_grade > max(model.grades, default=min_grade):
        raise ValueError(f"no rating reached grade {min_grade}")
    grade_index = (
        -1 if min_grade is None else int(np.searchsorted(model.grades, min_grade))
    )

    def score_batch(texts: pa.Array) -> pa.Array:
        scores = model.scores(extract_text_features(texts), len(texts)).astype(float)
        tail_probs = model.tails(scores)
        expected_grades = (
            tail_probs @ np.diff(model.grades, prepend=0)
            if model.grades
            else [None] * len(texts)
        )
        has_text = pc.binary_length(texts).to_numpy() > 0
        columns = {
            "quality_score": scores,
            "expected_grade": pa.array(expected_grades, pa.float64()),
            "tail_probability": tail_probs[:, grade_index],
            "selected": has_text & (tail_probs[:, grade_index] >= min_probability),
        }
        return pa.record_batch(columns).to_struct_array()

    return with_struct_fields(
        docs, sliced_udf(score_batch, _PREDICTION_TYPE)(utf8_text())
    )


def keep_selected(
    docs: DataFrame,
    model: OrdinalModel,
    min_grade: float | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return the rows selected by `score_document_quality`, with only their original columns."""
    nested_docs = docs.select(struct("*").alias("row"), "text")
    return (
        score_document_quality(nested_docs, model, min_grade, min_probability)
        .where("selected")
        .select("row.*")
    )


def _fit_quality_model(
    batches: Iterable[pa.RecordBatch], penalty: float
) -> Iterator[pa.RecordBatch]:
    if not (batch_list := list(batches)):
        return
    examples = pa.Table.from_batches(batch_list)
    col_indices, offsets = flatten_lists(examples["columns"])
    row_indices = np.repeat(np.arange(len(examples), dtype=np.int32), np.diff(offsets))
    features = SparseRows(
        row_indices, col_indices, flatten_lists(examples["values"])[0]
    )
    model = fit_ordinal(features, examples["grade"].to_numpy(), penalty)
    yield pa.RecordBatch.from_pylist([asdict(model)], _MODEL_SCHEMA)


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    features = extract_text_features(texts)
    order = np.argsort(features.rows, kind="stable")
    offsets = lengths_to_offsets(np.bincount(features.rows, minlength=len(texts)))
    feature_lists = {
        "columns": list_array(features.columns[order].astype(np.int32), offsets),
        "values": list_array(features.values[order].astype(np.float32), offsets),
    }
    return pa.record_batch(feature_lists).to_struct_array()
