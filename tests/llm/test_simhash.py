"""Tests for SimHash fingerprints and near-duplicate grouping against a brute-force pairwise reference."""

import random
import re
from collections import defaultdict
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from reelgauge.errors import InvalidInputError
from reelgauge.llm import queries
from reelgauge.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    near_duplicate_groups,
    replicate_to_anchors,
)
from tests.comparing import collect_sorted_tuples
from tests.llm.corpus import (
    run_corpus_sql,
    documents,
    find_connected_components,
    prose,
    table,
    with_clashing_columns,
)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return {doc_id: doc_id for doc_id in fingerprints} | find_connected_components(
        edges
    )


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def flip_random_bits(value: int, n_bits: int, rng: random.Random) -> int:
    return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))


@pytest.mark.parametrize("max_distance", [0, 1, 3, 6])
def test_fingerprint_is_replicated_to_a_home_anchor_of_each_near_duplicate(
    spark, max_distance
):
    rng = random.Random(max_distance)
    originals = [rng.getrandbits(64) for _ in range(300)]
    fingerprints = [
        *originals,
        *(flip_random_bits(value, max_distance, rng) for value in originals),
    ]
    replicated = replicate_to_anchors(
        table(
            spark, enumerate(map(signed, fingerprints)), "node long, fingerprint long"
        ),
        max_distance,
    )
    anchors = defaultdict(set)
    home_anchors = defaultdict(set)
    for node, anchor, is_home in collect_sorted_tuples(
        replicated, "node", "anchor", "at_home"
    ):
        anchors[node].add(anchor)
        home_anchors[node] |= {anchor} if is_home else set()
    assert all(
        home_anchors[n] & anchors[n + 300] and anchors[n] & home_anchors[n + 300]
        for n in range(300)
    )
    assert max(map(len, anchors.values())) <= 32


def test_grouping_matches_brute_force_for_dense_clusters_and_chains(spark):
    rng = random.Random(5)
    centre, chain = rng.getrandbits(64), [2**64 - 1]
    for _ in range(25):
        chain.append(flip_random_bits(chain[-1], rng.choice([2, 3, 3, 3, 4]), rng))
    values = [
        *chain,
        *[centre] * 200,
        *(flip_random_bits(centre, rng.randint(1, 6), rng) for _ in range(300)),
        0,
        7,
    ]
    rng.shuffle(values)
    fingerprints = table(
        spark, enumerate(map(signed, values)), "doc_id long, fingerprint long"
    )
    groups = group_fingerprints(fingerprints, cell_rows=16)
    assert collect_sorted_tuples(groups, "doc_id", "component_id") == sorted(
        reference_components(dict(enumerate(values)), 3).items()
    )


def test_handles_edge_case_rows(spark):
    long_text = prose(30_000, 2)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two WORDS"),
        (5, "two\twords "),
        (5, "two\twords "),
        (6, "É a"),
    ]
    rows += [
        (7, long_text),
        (8, f"{long_text} more"),
        (None, "two words"),
        (None, "alone"),
    ]
    component_ids = [1, 1, 1, 4, 4, 4, 6, 7, 7, 4, None]
    expected = [
        (doc_id, signed(reference_fingerprint(text)), component_id)
        for (doc_id, text), component_id in zip(rows, component_ids)
    ]
    groups = near_duplicate_groups(with_clashing_columns(table(spark, rows)))
    assert collect_sorted_tuples(groups) == collect_sorted_tuples(
        table(spark, expected, "doc_id long, fingerprint long, component_id long")
    )


def test_keeps_one_document_per_group_and_preserves_columns(spark):
    docs = with_clashing_columns(documents(spark, ["a b c d", "x y z", "A  b c d"]))
    assert (
        collect_sorted_tuples(drop_near_duplicates(docs))
        == collect_sorted_tuples(docs)[:2]
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()


def test_rejects_negative_max_distance(spark):
    with pytest.raises(InvalidInputError, match="max_distance"):
        replicate_to_anchors(spark.range(1).toDF("fingerprint"), -1)


@pytest.mark.usefixtures("as_in_production")
def test_query_matches_brute_force(spark, tiny):
    fingerprints = {
        row["doc_id"]: reference_fingerprint(row["text"])
        for row in run_corpus_sql("FROM documents", tiny).to_pylist()
    }
    expected = sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in reference_components(fingerprints, 3).items()
    )
    assert collect_sorted_tuples(queries.simhash_groups(spark, tiny)) == expected
