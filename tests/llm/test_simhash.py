"""Test SimHash grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
import xxhash

from leadloom.llm import queries
from leadloom.llm.components import connected_components
from leadloom.llm.simhash import (
    block_masks,
    find_near_duplicate_edges,
    find_near_duplicate_groups,
)
from tests.helpers import assert_rows_equal, configured
from tests.llm.corpora import (
    collect_by_doc_id,
    create_corpus_df,
    make_edge_case_rows,
    deduplicate_by_id,
    load_texts,
)


def fingerprint(text: str) -> int:
    words = text.encode().lower().split()
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def expected_component_labels(
    fingerprints: dict[int, int], radius: int
) -> dict[int, int]:
    labels = {node: node for node in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius and labels[
            a
        ] != labels[b]:
            low, high = sorted((labels[a], labels[b]))
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


def flip_random_bits(value: int, n_bits: int, rng: random.Random) -> int:
    return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))


def test_groups_match_brute_force_on_edge_cases(spark):
    fingerprints = {
        doc_id: fingerprint(text)
        for doc_id, text in deduplicate_by_id(make_edge_case_rows()).items()
    }
    actual = collect_by_doc_id(
        find_near_duplicate_groups(create_corpus_df(spark, make_edge_case_rows()))
    )
    assert {
        doc_id: row.fingerprint % 2**64 for doc_id, row in actual.items()
    } == fingerprints
    assert {
        doc_id: row.component_id for doc_id, row in actual.items()
    } == expected_component_labels(fingerprints, 4)
    assert [actual[n].component_id for n in (1, 2, 6, 9)] == [0, 0, 5, 5]


def test_finds_edges_across_tile_and_batch_boundaries(spark):
    rng = random.Random(1)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(3))]
    values = {
        flip_random_bits(centre, rng.randint(0, 6), rng)
        for centre in centres
        for _ in range(120)
    }
    for base in [rng.getrandbits(64) for _ in range(60)]:
        values |= {base, flip_random_bits(base, 4, rng), flip_random_bits(base, 5, rng)}
    fingerprints = dict(enumerate(rng.sample(sorted(values), len(values))))
    signed_rows = [
        ((value + 2**63) % 2**64 - 2**63, node) for node, value in fingerprints.items()
    ]
    distinct_fingerprints = spark.createDataFrame(
        signed_rows, "fingerprint BIGINT, node BIGINT"
    )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}):
        actual = dict(
            connected_components(
                find_near_duplicate_edges(distinct_fingerprints, 4, tile_size=5)
            ).collect()
        )
    assert actual == {
        node: label
        for node, label in expected_component_labels(fingerprints, 4).items()
        if node != label
    }


@pytest.mark.parametrize("n_fingerprints", [0, 10**9, 10**12])
@pytest.mark.parametrize("radius", [0, 3, 4])
def test_fingerprints_within_radius_match_under_at_least_one_mask(
    n_fingerprints, radius
):
    masks = block_masks(n_fingerprints, radius)
    rng = random.Random(2)
    for diff_bits in (flip_random_bits(0, radius, rng) for _ in range(500)):
        assert any(mask & diff_bits == 0 for mask in masks)


def test_long_chain_forms_single_component(spark):
    nodes = random.Random(3).sample(range(40), 40)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])]
    components = connected_components(
        spark.createDataFrame(edges, "node BIGINT, other BIGINT")
    )
    assert_rows_equal(components, [(node, 0) for node in range(1, 40)])


def test_empty_corpus_returns_no_groups(spark):
    assert find_near_duplicate_groups(create_corpus_df(spark, [])).collect() == []


def test_report_matches_brute_force(spark, small):
    fingerprints = {
        doc_id: fingerprint(text) for doc_id, text in load_texts(small).items()
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", label)
        for doc_id, label in expected_component_labels(fingerprints, 4).items()
    ]
    assert_rows_equal(queries.simhash_groups(spark, small), expected)
