import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from flybyte.llm.bk_tree import build_tree, search_tree
from flybyte.llm.components import connected_components
from flybyte.llm.queries import read_table, simhash_groups
from flybyte.llm.simhash import (
    drop_edited_near_duplicates,
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from flybyte.sources.scratch import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    corpus,
    get_physical_plan,
    random_text,
    with_conflicting_columns,
)


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingle_starts = range(max(1, len(words) - 2) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42)
        for i in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def clustered_fingerprints(n_clusters: int, cluster_size: int) -> list[int]:
    rng, fingerprints = random.Random(1), set()
    for _ in range(n_clusters):
        centre = rng.getrandbits(64)
        for _ in range(cluster_size):
            fingerprints.add(
                (
                    centre
                    ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
                )
                - 2**63
            )
    return sorted(fingerprints)


@pytest.mark.parametrize("radius", [0, 2, 5, 64])
def test_tree_search_finds_exactly_the_nodes_within_the_radius(radius):
    fingerprints = [*clustered_fingerprints(6, 60), 0, -1, -(2**63), 2**63 - 1]
    tree = build_tree(np.array(fingerprints * 2))
    actual = [
        (fingerprints[probe], int(tree.fingerprints[node]))
        for batch in search_tree(tree, np.array(fingerprints), radius)
        for probe, node in zip(*batch, strict=True)
    ]
    assert sorted(actual) == sorted(
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if hamming_distance(a, b) <= radius
    )


@pytest.mark.parametrize(("shard_size", "broadcast_limit"), [(4096, 1 << 20), (100, 0)])
def test_edges_yield_same_components_as_all_pairs_comparison(
    spark, shard_size, broadcast_limit
):
    fingerprints = clustered_fingerprints(3, 400)
    fingerprints_df = create_small_df(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    edges_df = link_fingerprints(fingerprints_df, 2, shard_size, broadcast_limit)
    close_pairs = [
        pair for pair in combinations(fingerprints, 2) if hamming_distance(*pair) <= 2
    ]
    assert ("BroadcastHashJoin" in get_physical_plan(edges_df)) == bool(broadcast_limit)
    assert reference_connected_components(
        fingerprints, edges_df.collect()
    ) == reference_connected_components(fingerprints, close_pairs)


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(2).sample(range(60), 60)
    edges = [
        *zip(path, path[1:], strict=False),
        *((500, leaf) for leaf in range(100, 200)),
        (7, 7),
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        create_small_df(spark, edges * 2, "a long, b long")
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_query_matches_brute_force(spark, tiny_data, tmp_path):
    rows = read_table(spark, tiny_data, "documents").select("doc_id", "text").collect()
    rows += [
        (10_000 - n_words, random_text(0, n_words)) for n_words in range(400, 700, 3)
    ]
    corpus(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    component_ids = reference_connected_components(fingerprints, edges)
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in sorted(fingerprints)
    ]
    assert (
        sorted(map(tuple, simhash_groups(spark, str(tmp_path)).collect())) == expected
    )


def test_assigns_fingerprints_and_groups_to_edge_case_rows(spark):
    rows = near_duplicate_groups(
        with_conflicting_columns(corpus(spark, EDGE_CASE_DOCUMENTS))
    ).collect()
    fingerprints = [
        (doc_id, reference_simhash(text)) for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    expected = [
        (
            doc_id,
            fingerprint,
            min(
                {other_id for other_id, value in fingerprints if value == fingerprint}
                - {None},
                default=None,
            ),
        )
        for doc_id, fingerprint in fingerprints
    ]
    unsigned_rows = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in rows
    ]
    assert sorted(unsigned_rows, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("broadcast_limit", [1 << 20, 0])
def test_deduplication_keeps_one_row_per_group(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr("flybyte.operators.keyed.MAX_BROADCAST_BYTES", broadcast_limit)
    text = random_text(1, 3_000)
    other_text = random_text(2, 30)
    rows = [
        (None, text),
        (5, f"{text} more"),
        *[(3, text.upper())] * 2,
        (None, other_text),
        (9, None),
        (8, ""),
    ]
    docs_df = with_conflicting_columns(corpus(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert (
        "BroadcastHashJoin" if broadcast_limit else "ShuffledHashJoin"
    ) in get_physical_plan(deduplicated_df)
    assert "SortMergeJoin" not in get_physical_plan(deduplicated_df)
    expected = [(3, text.upper()), (8, ""), (None, other_text)]
    assert sorted((row[:2] for row in deduplicated_df.collect()), key=repr) == expected


def test_edited_documents_are_deduplicated_by_original_then_current_text(spark):
    a, b, c, d = (random_text(seed, 20_000) for seed in range(4))
    original = {
        1: a,
        2: f"{a}\nbye",
        3: b,
        4: f"{b}\nbye",
        5: "bye",
        6: f"{c}\nend",
        7: f"{d}\nend",
        8: a,
    }
    edited = original | {
        2: "bye",
        4: "bye",
        6: "end",
        7: "end",
        8: "a line that it never had",
    }
    assert all(
        hamming_distance(
            reference_simhash(original[n]), reference_simhash(original[n + 1])
        )
        <= 2
        for n in (1, 3)
    )
    edited_df = corpus(spark, [*edited.items(), (6, "end")])
    original_df = corpus(spark, [*original.items()] * 2)
    assert sorted(
        row[0] for row in drop_edited_near_duplicates(edited_df, original_df).collect()
    ) == [1, 3, 5, 6, 8]


def test_empty_corpus_has_no_groups(spark):
    assert near_duplicate_groups(corpus(spark, [])).collect() == []
