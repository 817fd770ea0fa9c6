"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from flybyte.sources.scratch import create_small_df

Document = tuple[int | None, str | None]


def random_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    words = (
        rng.choices("abcdefghiklmnoprstu", k=rng.randint(3, 8)) for _ in range(n_words)
    )
    return " ".join(map("".join, words))


@cache
def huge_text() -> str:
    """Generate over 4 MB of distinct lines, exceeding every operator's slice or segment size."""
    rng = random.Random(0)
    vocabulary = random_text(0, 3_000).split()
    return "\n".join(" ".join(rng.choices(vocabulary, k=100)) for _ in range(6_800))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "ÉTÉ été İ ß 数据 🙂 a b  c　\n\u0085d",
    "nul\x00inside, it's   spaced\n\n\n  out \r\nand ends  ",
    "<s> </s> <unk> <|endoftext|>x ▁marked▁ �",
    "x" * 5_000,
]

# Covers null and duplicate IDs, a duplicate row, and a text much longer than the rest.
EDGE_CASE_DOCUMENTS: list[Document] = [
    *enumerate(EDGE_CASE_TEXTS, start=900),
    (None, random_text(901, 20)),
    (None, None),
    (-7, random_text(902, 20)),
    (950, random_text(903, 20)),
    (950, random_text(903, 20)),
    (950, random_text(904, 20)),
    (2**40, "\n".join([random_text(905, 700)] * 110)),
]


def corpus(spark: SparkSession, documents: Iterable[Document]) -> DataFrame:
    return create_small_df(spark, list(documents), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *output_cols: str) -> DataFrame:
    """Add columns whose names collide with the operators' intermediate columns and with `output_cols`."""
    names = [
        "row",
        "result",
        "key",
        "fingerprint",
        "position",
        "count",
        "lines",
        "rank",
        "a.b",
        *output_cols,
    ]
    return df.select("*", *(lit("extra").alias(name) for name in names))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
