"""Tests for the conversation prefix trie. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, explode, greatest, lit, struct

from flybyte.llm.digests import digest_sorted_values
from flybyte.llm.monoids import SequenceHashMonoid, SumMonoid, with_running_product
from flybyte.llm.prefix_trie import HASHES, build_prefix_trie
from flybyte.llm.queries import prefix_report
from tests.builders import table, values
from tests.llm.corpora import huge_text, get_physical_plan, with_conflicting_columns


def turn_table(turns):
    return table(turns, "conv_id long, turn long, role string, text string")


def branch_table(branches):
    return table(branches, "conv_id long, base_id long, n_head long")


def hash_ids(ids):
    return hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()


def brute_force(turns, branches=()):
    """Build the expected prefix report by materializing every conversation and all its prefixes."""
    stored = defaultdict(list)
    normalized = (
        (conv_id, turn is not None, turn, role or "", text or "")
        for conv_id, turn, role, text in turns
    )
    for conv_id, _, _, role, text in sorted(
        row for row in normalized if row[0] is not None
    ):
        stored[conv_id].append((role, text))
    chats = dict(stored) | {
        conv_id: stored[base_id][:n] + stored[conv_id][n:]
        for conv_id, base_id, n in branches
    }
    ids_by_prefix = defaultdict(list)
    children = defaultdict(list)
    for conv_id, chat in chats.items():
        for depth in range(len(chat) + 1):
            ids_by_prefix[tuple(chat[:depth])].append(conv_id)
    rows = []
    for node in sorted(ids_by_prefix, key=len, reverse=True):
        ids, child_stats = ids_by_prefix[node], children[node]
        n_leaves = sum(leaves for leaves, _ in child_stats) or 1
        n_saved = sum(words for _, words in child_stats) + (len(ids) - 1) * len(
            node and node[-1][1].encode().split()
        )
        parent_id = min(ids_by_prefix[node[:-1]]) if node else None
        ends_digest = hash_ids(
            conv_id for conv_id in ids if len(chats[conv_id]) == len(node)
        )
        rows.append(
            (
                min(ids),
                len(node),
                parent_id,
                len(ids),
                len(child_stats),
                n_leaves,
                n_saved,
                ends_digest,
            )
        )
        children[node[:-1]].append((n_leaves, n_saved))
    return sorted(rows, key=lambda row: row[:2])


def random_turns(seed, n_chats):
    rng = random.Random(seed)
    roles = ["user", "user", "user", "", None]
    texts = ["hi", "hi", "a b\tc d", "Hi", "", None]
    return [
        (
            conv_id,
            rng.choice([turn, turn, turn, 1, None]),
            rng.choice(roles),
            rng.choice(texts),
        )
        for conv_id in range(-3, n_chats)
        for turn in range(rng.randrange(6))
    ]


def test_small_trie_has_expected_nodes_and_ends():
    chats = {1: ["a b", "c"], 2: ["a b", "d"], 3: ["a b"], 4: ["x", "y", "z"]}
    turns = [
        (conv_id, 10 * i, "user", text)
        for conv_id in chats
        for i, text in enumerate(chats[conv_id])
    ]
    trie = build_prefix_trie(turn_table(turns), branch_table([(4, 1, 2)]))
    assert values(trie.nodes) == [
        (1, 0, None, 4, 1, 2, 7, None, None),
        (1, 1, 1, 4, 2, 2, 7, 1, 0),
        (1, 2, 1, 2, 1, 1, 1, 1, 10),
        (2, 2, 1, 1, 0, 1, 0, 2, 10),
        (4, 3, 1, 1, 0, 1, 0, 4, 20),
    ]
    assert values(trie.ends) == [(1, 1, 2), (2, 2, 2), (3, 1, 1), (4, 4, 3)]
    assert "Python" not in get_physical_plan(trie.nodes)


@pytest.mark.usefixtures("many_partitions")
def test_handles_branches_ties_nulls_and_conversations_spanning_partitions():
    rng = random.Random(2)
    long_chat = [
        (conv_id, i // 2, "user", f"word {i % 7}")
        for conv_id in (90, 91)
        for i in range(300)
    ]
    turns = [
        *random_turns(1, 60),
        *long_chat,
        *[(92, 0, "user", "again")] * 200,
        (None, 0, "user", "lost"),
    ]
    branches = [
        (n, rng.choice([0, 1, 2, 90, 999, None, n]), rng.randrange(5))
        for n in range(0, 70, 2)
    ]
    branches.append((91, 90, 150))
    turns_df = with_conflicting_columns(
        turn_table(turns), "node", "content", "address", "hash"
    )
    assert values(prefix_report(turns_df, branch_table(branches))) == brute_force(
        turns, branches
    )


def test_handles_edge_case_branch_rows_and_huge_texts():
    texts = {1: huge_text(), 2: huge_text(), 3: huge_text() + "!", 4: "short"}
    turns = [(conv_id, 0, "user", text) for conv_id, text in texts.items()]
    branches = [
        (None, 1, 1),
        (2, 4, None),
        (3, 4, -1),
        (4, 3, 2**40),
        (4, 3, 2**40),
        (4, 4, 0),
    ]
    assert values(
        prefix_report(turn_table(turns), branch_table(branches))
    ) == brute_force(turns, [(4, 3, 9)])


def test_empty_input_returns_no_nodes():
    assert values(prefix_report(turn_table([]))) == []


def test_detects_fingerprint_collisions_without_merging_prefixes(caplog):
    turns = [(n, 0, "user", f"turn {n}") for n in range(9)]
    weak_hash = SequenceHashMonoid(seed=0, primes=[5])
    nodes = build_prefix_trie(turn_table(turns), hashes=[weak_hash, HASHES[0]]).nodes
    assert [row[:7] for row in values(nodes)] == [row[:7] for row in brute_force(turns)]
    assert "hashing again" in caplog.text
    with pytest.raises(RuntimeError, match="same fingerprint"):
        build_prefix_trie(turn_table(turns), hashes=[weak_hash])


def test_fingerprints_satisfy_concatenation_laws(spark):
    monoid, (a, b, c, ab, bc) = HASHES[0], map(col, ["a", "b", "c", "ab", "bc"])
    singletons = spark.range(1).select(
        *(monoid.single(lit(name)).alias(name) for name in "abc")
    )
    checks = singletons.withColumns(
        {"ab": monoid.combine(a, b), "bc": monoid.combine(b, c)}
    ).select(
        monoid.combine(ab, c) == monoid.combine(a, bc),
        monoid.combine(monoid.empty(), a) == monoid.combine(a, monoid.empty()),
        monoid.without_head(ab, a) == b,
        monoid.without_tail(ab, b) == a,
        monoid.with_other_head(ab, a, bc) == monoid.combine(bc, b),
        monoid.with_other_head(monoid.combine(ab, c), ab, b) == bc,
        monoid.combine(b, a) != ab,
    )
    assert all(checks.first())


def test_concatenation_laws_hold_for_any_sequence_length(spark):
    monoid, (run, a) = HASHES[0], map(col, ["run", "a"])
    singleton = spark.range(1).select(monoid.single(lit("a")).alias("a"))
    lengths = [0, 1, 255, 256, 65_535, 65_536, 2**24, 2**31 - 3, 2**31, 2**40]
    runs = singleton.withColumn("length", explode(lit(lengths))).select(
        "a", a.withField("length", col("length")).alias("run")
    )
    pairs = runs.withColumns(
        {"run_a": monoid.combine(run, a), "a_run": monoid.combine(a, run)}
    )
    checks = pairs.select(
        monoid.combine(col("run_a"), run) == monoid.combine(run, col("a_run")),
        monoid.without_head(col("run_a"), run) == a,
    )
    assert list(map(tuple, checks.collect())) == [(True, True)] * len(lengths)


@pytest.mark.usefixtures("many_partitions")
def test_running_products_and_digests_handle_group_spanning_tasks_and_batches(spark):
    df = spark.range(30_000).select(
        "id", greatest(col("id") - 29_990, lit(0)).alias("group")
    )
    ones_df = df.withColumn("one", struct(lit(1).alias("n")))
    running_counts = with_running_product(
        ones_df, "group", ["id"], "one", SumMonoid("n"), "so_far"
    )
    assert values(running_counts, "id", "so_far.n") == [
        (n, n + 1 if n <= 29_990 else 1) for n in range(30_000)
    ]
    digests = values(digest_sorted_values(df, ["group"], "id", "digest"))
    assert digests == [
        (0, hash_ids(range(29_991))),
        *((n, hash_ids([29_990 + n])) for n in range(1, 10)),
    ]
