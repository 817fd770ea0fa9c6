"""SentencePiece encoding and decoding of a corpus. Neither needs a shuffle."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from flybyte.llm.arrays import list_array
from flybyte.llm.corpus import utf8_text, with_struct_fields
from flybyte.llm.piece_model import PieceModel
from flybyte.llm.tasks import CachedBroadcast, sliced_udf


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    add_begin: bool = False,
    add_end: bool = True,
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize each full text into an `ids` column, optionally adding the model's BOS and EOS ids.

    Null text is treated as empty and gets only those special tokens. Rows are encoded independently, so
    duplicates and null ids need no special handling, and an empty corpus returns no rows. An existing
    `ids` column is replaced.

    `with_decoded` also adds the output of `decode_pieces`, without a second Python worker per task.
    """
    model = PieceModel(model_path)
    bos_ids = [model.begin_id] * add_begin
    eos_ids = [model.end_id] * add_end
    if min(bos_ids + eos_ids, default=0) < 0:
        raise ValueError(f"{model_path} lacks a begin or end id that was asked for")
    broadcast_model = CachedBroadcast(docs.sparkSession, model)

    def encode(texts: pa.Array) -> pa.Array:
        ids, offsets = broadcast_model.get().encode(texts)
        for special_ids, boundary in (
            (bos_ids, slice(None, -1)),
            (eos_ids, slice(1, None)),
        ):
            if special_ids:
                ids = np.insert(ids, offsets[boundary], special_ids)
                offsets = offsets + np.arange(len(offsets))
        id_lists = list_array(ids, offsets)
        decoded = (
            {"decoded": broadcast_model.get().decode(id_lists)} if with_decoded else {}
        )
        return pa.record_batch({"ids": id_lists, **decoded}).to_struct_array()

    schema = "ids array<int>, decoded string" if with_decoded else "ids array<int>"
    return with_struct_fields(docs, sliced_udf(encode, schema)(utf8_text()))


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Detokenize `ids` into a `decoded` column. A null or empty list decodes to an empty string.

    A null or out-of-vocabulary id fails the job, since it indicates that the wrong model is being used.
    """
    broadcast_model = CachedBroadcast(encoded.sparkSession, PieceModel(model_path))
    decode_udf = sliced_udf(
        lambda id_lists: broadcast_model.get().decode(id_lists), "string"
    )
    return encoded.withColumn("decoded", decode_udf(col("ids")))
