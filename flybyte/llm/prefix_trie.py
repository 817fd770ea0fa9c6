"""Build a prefix trie over conversation turns and measure the savings from prefix sharing.

A conversation can be a branch: a prefix of another conversation followed by its own turns. Branches are
never expanded to full text. Each stored turn gets the fingerprint of the prefix ending at it, and a branch's
prefix fingerprints are monoid products of two of those. Texts are re-read only to check for hash collisions.

Only built-in Spark SQL is used, and the number of steps is independent of conversation length.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    explode,
    greatest,
    ifnull,
    least,
    lit,
    monotonically_increasing_id,
    named_struct,
    regexp_count,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from flybyte.llm.monoids import SequenceHashMonoid, SumMonoid, with_running_product
from flybyte.operators.bloom import BloomFilter
from flybyte.operators.keyed import keep_first, skew_aware_join
from flybyte.sources.scratch import materialize, materialize_with_count, create_small_df

log = logging.getLogger(__name__)

# Each hash has 93 bits. The next one is tried only after a fingerprint collision.
HASHES = tuple(SequenceHashMonoid(seed) for seed in range(3))

_BRANCHES_SCHEMA = "conv_id long, base_id long, n_head long"
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SUBTREE_TOTAL_COLUMNS = ("n_leaves", "saved_tokens")


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one node per distinct turn prefix, keyed by `depth` and its smallest member `conv_id`."""

    nodes: DataFrame
    """One row per node: `conv_id`, `depth`, `parent_conv_id`, `n_convs`, `n_children`, `n_leaves`,
    `saved_tokens`, and the location of its last turn (`source_conv_id`, `source_turn`)."""
    ends: DataFrame
    """One row per conversation (`member_id`), with the `conv_id` and `depth` of its terminal node."""


def build_prefix_trie(
    turns: DataFrame,
    branches: DataFrame | None = None,
    hashes: Sequence[SequenceHashMonoid] = HASHES,
) -> PrefixTrie:
    """Build the trie of the conversations in `turns` (`conv_id`, `turn`, `role`, `text`), rooted at depth 0.

    Each row of `branches` (`conv_id`, `base_id`, `n_head`) replaces a conversation's first `n_head` turns
    with the first `n_head` stored turns of its base, or with all of them if the base is shorter.

    A node's members are the `n_convs` conversations that share its prefix. Two metrics cover its subtree,
    including the node itself: `n_leaves` counts the leaves, and `saved_tokens` sums the word count of each
    node's last turn times (`n_convs` - 1). Words are split on ASCII whitespace.

    A null role or text is treated as empty, and texts are never truncated. Null turn numbers sort first,
    ties are broken by role and then text, and duplicate rows count as separate turns. Rows with a null
    `conv_id` are dropped. A null `base_id` is an empty base, and a null or negative `n_head` is treated as 0.
    If a conversation has several branch rows, the smallest by (`base_id`, `n_head`) is used. Other columns
    are ignored. With no conversations, the trie has no nodes, not even a root.
    """
    prepared_turns = _prepare_turns(turns)
    branches = (
        create_small_df(turns.sparkSession, [], _BRANCHES_SCHEMA)
        if branches is None
        else branches
    )
    for monoid in hashes:
        hashed_turns = materialize(_fingerprint_turns(prepared_turns, monoid))
        prefixes = materialize(
            _build_prefixes(
                hashed_turns, _resolve_branches(hashed_turns, branches, monoid), monoid
            )
        )
        count_to_verify = F.sum(when(_has_multiple_source_turns(), col("n_convs")))
        groups, n_to_verify = materialize_with_count(
            _group_prefixes(prefixes), count_to_verify
        )
        if not n_to_verify or _is_collision_free(
            groups.filter(_has_multiple_source_turns()),
            n_to_verify,
            prefixes,
            prepared_turns,
        ):
            members = skew_aware_join(
                prefixes.select("node", "member_id", "is_end"), groups, "node", "inner"
            )
            ends = members.filter("is_end").select("member_id", "conv_id", _depth())
            return PrefixTrie(_build_nodes(groups, members, monoid), ends)
        log.warning("different prefixes share a fingerprint; hashing again")
    raise RuntimeError(
        "every set of hashes gave two different prefixes the same fingerprint"
    )


def _prepare_turns(turns: DataFrame) -> DataFrame:
    """Return each turn's `content` and its lookup key, `address`."""
    conv_id = col("conv_id").cast("long")
    fields = (
        ifnull(col(name).cast("string"), lit("")).alias(name)
        for name in ("role", "text")
    )
    content = struct(*fields)
    address = struct(
        conv_id.alias("conv_id"), "turn", xxhash64(content).alias("checksum")
    )
    return turns.filter(conv_id.isNotNull()).select(
        address.alias("address"), content.alias("content")
    )


def _fingerprint_turns(
    prepared_turns: DataFrame, monoid: SequenceHashMonoid
) -> DataFrame:
    """Compute each stored turn's prefix fingerprint (`so_far`) and its metadata without the text (`last`)."""
    turn_key = struct("address.conv_id", "address.turn").alias("slot")
    tied_keys, n_tied = materialize_with_count(
        prepared_turns.groupBy(turn_key).count().filter(col("count") > 1)
    )
    enriched = prepared_turns.select(
        turn_key,
        "address",
        "address.conv_id",
        "address.turn",
        "content",
        monoid.single(col("content")).alias("hash"),
        regexp_count("content.text", lit(_WORD_PATTERN)).cast("long").alias("n_words"),
    )
    # Include text in the sort only for turns that may need a tiebreaker. The row id avoids skew from duplicates.
    tie_filter = BloomFilter.of(tied_keys.select("slot"), n_tied)
    rows = tie_filter.passing(enriched).union(
        tie_filter.failing(enriched).withColumn("content", lit(None))
    )
    rows = materialize(rows.withColumn("row_id", monotonically_increasing_id()))
    prefix_hashes = with_running_product(
        rows, "conv_id", ["turn", "content", "row_id"], "hash", monoid, "so_far"
    )
    turn_ref = _turn_ref("conv_id", "so_far.length")
    last_turn = struct(turn_ref, "address", "hash", "n_words").alias("last")
    return prefix_hashes.select("conv_id", "so_far", turn_ref, last_turn)


def _resolve_branches(
    hashed_turns: DataFrame, branches: DataFrame, monoid: SequenceHashMonoid
) -> DataFrame:
    """Resolve each conversation's base, `n_turns`, and prefix fingerprints (`borrowed` replaces `dropped`)."""
    typed = branches.select(
        *(col(name).cast("long") for name in ("conv_id", "base_id", "n_head"))
    )
    deduped = keep_first(
        typed.filter(col("conv_id").isNotNull()), ["conv_id"], ["base_id", "n_head"]
    )
    lengths = hashed_turns.groupBy("conv_id").agg(count("*").alias("n_own"))
    resolved = skew_aware_join(
        lengths.join(deduped, "conv_id", "full"),
        lengths.toDF("base_id", "n_base"),
        "base_id",
    )
    n_head = greatest("n_head", lit(0))
    for prefix_col, id_col, length_col in (
        ("borrowed", "base_id", "n_base"),
        ("dropped", "conv_id", "n_own"),
    ):
        with_ref = resolved.select(
            "*", _turn_ref(id_col, least(n_head, zeroifnull(length_col)))
        )
        joined = skew_aware_join(
            with_ref, hashed_turns.select("place", "so_far"), "place"
        )
        resolved = joined.select(
            *resolved.columns, coalesce("so_far", monoid.empty()).alias(prefix_col)
        )
    n_turns = zeroifnull("n_own") - col("dropped.length") + col("borrowed.length")
    return materialize(
        resolved.select(
            "conv_id", "base_id", "borrowed", "dropped", n_turns.alias("n_turns")
        )
    )


def _build_prefixes(
    hashed_turns: DataFrame, resolved_branches: DataFrame, monoid: SequenceHashMonoid
) -> DataFrame:
    """Return one row per conversation and depth, with its fingerprint (`node`) and a reference to its `last` turn."""
    prefix_hash, base_hash, dropped_hash = map(col, ("so_far", "borrowed", "dropped"))
    roots = resolved_branches.select(
        "conv_id", "n_turns", monoid.empty().alias("node"), lit(None).alias("last")
    )
    base_refs = (
        resolved_branches.filter(base_hash["length"] > 0)
        .withColumn("position", explode(sequence(lit(1), base_hash["length"])))
        .select("conv_id", "n_turns", _turn_ref("base_id", "position"))
    )
    heads = skew_aware_join(
        base_refs, hashed_turns.drop("conv_id"), "place", "inner"
    ).withColumn("node", prefix_hash)
    suffixes = (
        skew_aware_join(hashed_turns, resolved_branches, "conv_id", "inner")
        .filter(prefix_hash["length"] > dropped_hash["length"])
        .withColumn(
            "node", monoid.with_other_head(prefix_hash, dropped_hash, base_hash)
        )
    )
    prefixes = (
        suffixes.select(*roots.columns).union(heads.select(*roots.columns)).union(roots)
    )
    is_end = col("node.length") == col("n_turns")
    return prefixes.select(
        col("conv_id").alias("member_id"), "node", "last", is_end.alias("is_end")
    )


def _group_prefixes(prefixes: DataFrame) -> DataFrame:
    return prefixes.groupBy("node").agg(
        F.min("member_id").alias("conv_id"),
        count("*").alias("n_convs"),
        bool_and("is_end").alias("is_leaf"),
        F.min("last").alias("last"),
        F.max("last.place").alias("other_place"),
    )


def _has_multiple_source_turns() -> Column:
    """Check whether a group's members reference multiple stored turns. Branches of one base share a turn."""
    return col("last.place") != col("other_place")


def _is_collision_free(
    groups: DataFrame, n_members: int, prefixes: DataFrame, prepared_turns: DataFrame
) -> bool:
    """Return whether all turns referenced by each group have the same role and text.

    This is sufficient: equal fingerprints with equal last turns have equal parents, which are also checked.
    """
    turn_refs = materialize(
        skew_aware_join(prefixes, groups.select("node"), "node", "inner")
        .select("node", "last.address")
        .distinct()
    )
    candidates = (
        BloomFilter.of(turn_refs.select("address"), n_members)
        .passing(prepared_turns)
        .distinct()
    )
    mismatch = F.min("content") != F.max("content")
    compared = (
        skew_aware_join(turn_refs, candidates, "address", "inner")
        .groupBy("node")
        .agg(mismatch.alias("differs"))
    )
    return compared.filter("differs").isEmpty()


def _build_nodes(
    groups: DataFrame, members: DataFrame, monoid: SequenceHashMonoid
) -> DataFrame:
    """Build the node table with parent references, child counts and subtree totals.

    A node's metrics are attributed to its smallest member, which also belongs to all of its ancestors.
    A subtree total is thus the sum of the contributions of its root's members at that depth and below.
    """
    is_owner = (col("member_id") == col("conv_id")).cast("long")
    metrics = col("is_leaf").cast("long"), (col("n_convs") - 1) * zeroifnull(
        "last.n_words"
    )
    contrib = struct(
        *(
            (is_owner * n).alias(name)
            for name, n in zip(_SUBTREE_TOTAL_COLUMNS, metrics, strict=True)
        )
    )
    contribs = members.select(
        "member_id", "node", (-_depth()).alias("height"), contrib.alias("credit")
    )
    suffix_sums = with_running_product(
        contribs,
        "member_id",
        ["height"],
        "credit",
        SumMonoid(*_SUBTREE_TOTAL_COLUMNS),
        "below",
    )

    parent = when(_depth() > 0, monoid.without_tail(col("node"), col("last.hash")))
    children = groups.select(parent.alias("node"), lit(1).alias("n_children"))
    totals = (
        suffix_sums.select("node", "below.*")
        .unionByName(children, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            *(
                zeroifnull(F.sum(name)).alias(name)
                for name in ("n_children", *_SUBTREE_TOTAL_COLUMNS)
            )
        )
    )
    parents = groups.select("node", "conv_id").toDF("parent", "parent_conv_id")
    return skew_aware_join(
        groups.join(totals, "node").withColumn("parent", parent), parents, "parent"
    ).select(
        "conv_id",
        _depth(),
        "parent_conv_id",
        "n_convs",
        "n_children",
        *_SUBTREE_TOTAL_COLUMNS,
        col("last.address.conv_id").alias("source_conv_id"),
        col("last.address.turn").alias("source_turn"),
    )


def _depth() -> Column:
    return col("node.length").alias("depth")


def _turn_ref(conv_id_col: str, position: Column | str) -> Column:
    """Build a reference to a stored turn from its conversation id and 1-based position."""
    return named_struct(lit("conv_id"), conv_id_col, lit("position"), position).alias(
        "place"
    )
