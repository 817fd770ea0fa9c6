"""Select the objects eligible for training and assign them to deterministic splits and folds."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, conv, floor, lit, md5, substring, when

from flybyte.schema import FIRST_OBSERVED, OBJECT_ID

SPLIT = "split"
TRAIN = "train"
VALIDATION = "validation"
TEST = "test"

# Default seed for all random operations.
SEED = 42


@dataclass(frozen=True)
class SplitFractions:
    """Fractions of the data held out for validation and testing. The remainder is used for training."""

    validation: float = 0.2
    test: float = 0.2

    def __post_init__(self) -> None:
        if min(self.validation, self.test) < 0 or self.validation + self.test >= 1:
            raise ValueError(
                "the held-out shares must not be negative, and must leave rows to train on"
            )


def filter_by_cutoff(df: DataFrame, cutoff: date) -> DataFrame:
    """Return the objects first observed on or before `cutoff`. Later ones are reserved for inference."""
    return df.filter(col(FIRST_OBSERVED) <= cutoff)


def with_split(
    df: DataFrame, fractions: SplitFractions = SplitFractions(), seed: int = SEED
) -> DataFrame:
    """Assign each object to the `train`, `validation` or `test` split."""
    uniform_hash = col("_draw")
    split = (
        when(uniform_hash < 1 - fractions.test - fractions.validation, TRAIN)
        .when(uniform_hash < 1 - fractions.test, VALIDATION)
        .otherwise(TEST)
    )
    return df.withColumn("_draw", _draw(seed)).withColumn(SPLIT, split).drop("_draw")


def with_fold(df: DataFrame, n_folds: int, seed: int = SEED) -> DataFrame:
    """Assign each object a `fold` from 0 to `n_folds` - 1."""
    return df.withColumn("fold", floor(_draw(seed) * n_folds).cast("int"))


def part(df: DataFrame, split: str) -> DataFrame:
    """Return the objects in the given split."""
    return df.filter(col(SPLIT) == split)


def _draw(seed: int) -> Column:
    """Hash the seed and object ID to a uniform value in [0, 1), so assignments are stable across runs."""
    digest = md5(concat(lit(f"{seed}:"), col(OBJECT_ID)))
    return conv(substring(digest, 1, 8), 16, 10).cast("long") / 2**32
