"""Monoids over Spark columns, and a distributed prefix scan for groups too large for a single task."""

import random
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lead,
    lit,
    max_by,
    pmod,
    shiftright,
    split,
    struct,
    when,
    xxhash64,
)

from flybyte.operators.ordered import SLICE, sliced
from flybyte.sources.scratch import materialize

# The largest primes below 2 ** 31, so the product of two residues fits in a long.
PRIMES = (2_147_483_647, 2_147_483_629, 2_147_483_587)


class Monoid(Protocol):
    """An associative operation on column values."""

    def combine(self, left: Column, right: Column) -> Column:
        """Combine two values."""

    def accumulate(self, value: Column, window: WindowSpec) -> Column:
        """Aggregate the values over a window that ends at the current row."""


class SumMonoid:
    """Field-wise addition of numeric structs."""

    def __init__(self, *fields: str) -> None:
        self._fields = fields

    def combine(self, left: Column, right: Column) -> Column:
        """Add two structs field by field."""
        return struct(
            *((left[name] + right[name]).alias(name) for name in self._fields)
        )

    def accumulate(self, value: Column, window: WindowSpec) -> Column:
        """Sum each field over a window."""
        return struct(
            *(F.sum(value[name]).over(window).alias(name) for name in self._fields)
        )


class SequenceHashMonoid:
    """Sequence fingerprints: a `length` and one polynomial rolling hash of the elements per prime modulus.

    Fingerprints support concatenation and prefix or suffix removal without access to the sequences.
    """

    def __init__(self, seed: int, primes: Sequence[int] = PRIMES) -> None:
        rng = random.Random(seed)
        self._lanes = [
            (f"mod_{prime}", prime, rng.randrange(2, prime)) for prime in primes
        ]

    def empty(self) -> Column:
        """Return the fingerprint of the empty sequence."""
        return self._pack(lit(0), (lit(0) for _ in self._lanes))

    def single(self, *cols: Column) -> Column:
        """Return the fingerprint of a single element made up of `cols`."""
        return self._pack(
            lit(1), (xxhash64(lit(base), *cols) for _, _, base in self._lanes)
        )

    def combine(self, left: Column, right: Column) -> Column:
        """Return the fingerprint of `left` concatenated with `right`."""
        hashes = (
            left[field] + right[field] * _mod_pow(base, left["length"], p)
            for field, p, base in self._lanes
        )
        return self._pack(left["length"] + right["length"], hashes)

    def without_head(self, sequence: Column, prefix: Column) -> Column:
        """Return the fingerprint of `sequence` with `prefix` removed."""
        return self.with_other_head(sequence, prefix, self.empty())

    def with_other_head(
        self, sequence: Column, prefix: Column, new_prefix: Column
    ) -> Column:
        """Return the fingerprint of `sequence` with `prefix` replaced by `new_prefix`."""
        shift = new_prefix["length"] - prefix["length"]
        hashes = (
            new_prefix[field]
            + (sequence[field] - prefix[field]) * _mod_pow(base, shift, p)
            for field, p, base in self._lanes
        )
        return self._pack(sequence["length"] + shift, hashes)

    def without_tail(self, sequence: Column, suffix: Column) -> Column:
        """Return the fingerprint of `sequence` with `suffix` removed."""
        length = sequence["length"] - suffix["length"]
        hashes = (
            sequence[field] - suffix[field] * _mod_pow(base, length, p)
            for field, p, base in self._lanes
        )
        return self._pack(length, hashes)

    def accumulate(self, value: Column, window: WindowSpec) -> Column:
        """Return the fingerprint of the concatenated sequences in a window."""
        length = F.sum(value["length"]).over(window)
        terms = (
            value[field] * _mod_pow(base, length - value["length"], p) % p
            for field, p, base in self._lanes
        )
        return self._pack(length, (F.sum(term).over(window) for term in terms))

    def _pack(self, length: Column, values: Iterable[Column]) -> Column:
        pairs = zip(self._lanes, values, strict=True)
        residues = (
            pmod(value.cast("long"), lit(prime)).alias(field)
            for (field, prime, _), value in pairs
        )
        return struct(length.cast("long").alias("length"), *residues)


def with_running_product(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[Column | str],
    value_col: str,
    monoid: Monoid,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the inclusive prefix scan of `value_col` per group. `group_col` must not be null.

    Rows are split into ordered slices. Only the last group of a slice can continue into the next one, so
    only one partial aggregate per slice needs to be carried over.
    """
    local_scan = monoid.accumulate(
        col(value_col), _cumulative_window([group_col, SLICE], order_by)
    )
    sliced_df = materialize(
        sliced(df, [group_col], order_by).withColumn(output_col, local_scan)
    )
    boundaries_df = sliced_df.groupBy(SLICE).agg(
        F.min(group_col).alias("_opening"),
        F.max(group_col).alias(group_col),
        max_by(output_col, struct(group_col, *order_by)).alias(output_col),
    )
    slice_window = Window.orderBy(SLICE)
    carry_df = (
        boundaries_df.withColumn(
            "_carried",
            monoid.accumulate(
                col(output_col), _cumulative_window([group_col], [SLICE])
            ),
        )
        .select(
            group_col,
            "_carried",
            *(lead(c).over(slice_window).alias(c) for c in (SLICE, "_opening")),
        )
        .filter(col(group_col) == col("_opening"))
    )
    carry = col("_carried")
    local_product = col(output_col)
    product = when(carry.isNull(), local_product).otherwise(
        monoid.combine(carry, local_product)
    )
    return sliced_df.join(broadcast(carry_df), [group_col, SLICE], "left").select(
        *df.columns, product.alias(output_col)
    )


def _cumulative_window(
    partition_by: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _mod_pow(base: int, exponent: Column, prime: int) -> Column:
    """Compute `base ** exponent` modulo `prime` with one table lookup per exponent byte, to stay in codegen.

    Powers repeat after `prime - 1` steps, so four bytes cover every exponent, including negative ones.
    """
    reduced = pmod(exponent, lit(prime - 1)).cast("int")
    factors = []
    for shift in range(0, prime.bit_length(), 8):
        factors.append(
            _power_table(pow(base, 1 << shift, prime), prime)[
                shiftright(reduced, shift) % 256
            ]
        )
    return reduce(lambda product, factor: product * factor % prime, factors)


def _power_table(base: int, prime: int) -> Column:
    """Return the first 256 powers. A string literal is one plan node, which Spark constant-folds to an array."""
    powers_csv = ",".join(str(pow(base, exponent, prime)) for exponent in range(256))
    return split(lit(powers_csv), ",").cast("array<long>")
