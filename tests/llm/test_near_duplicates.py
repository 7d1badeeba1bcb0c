"""Test SimHash grouping, lattice hashing and connected components against brute-force search."""

import math
import random
from itertools import combinations, product

import numpy as np
import pytest
import xxhash

from macropanel.llm import lattice
from macropanel.llm.components import find_connected_components
from macropanel.llm.embedding_dedup import group_similar_embeddings
from macropanel.llm.simhash import (
    HammingSearchPlan,
    drop_near_duplicates,
    find_near_duplicate_edges,
    group_by_simhash,
)
from macropanel.runtime import configured
from tests.llm.helpers import (
    to_sorted_tuples,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    brute_force_components,
    with_clashing_columns,
)

SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": 37}


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


@pytest.fixture(scope="module")
def corpus():
    """Return rows, their fingerprints and their components. IDs 100 to 111 are near-duplicates."""
    base = generate_text(1, 900)
    rows = make_edge_case_rows() + [
        (100 + i, f"{base} {generate_text(i, 2)}") for i in range(12)
    ]
    rows += [(None, base.upper()), (50, "ONE")]
    fingerprints = [reference_simhash(text) for _, text in rows]
    ids = [doc_id for doc_id, _ in rows]
    components = brute_force_components(
        ids, lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= 4
    )
    return rows, fingerprints, components


def test_fingerprints_and_groups_match_brute_force(spark, corpus):
    rows, fingerprints, components = corpus
    assert components.count(100) == 13 and len(set(fingerprints[-14:-2])) > 3
    actual = group_by_simhash(make_documents_df(spark, rows)).collect()
    assert to_sorted_tuples(
        [(i, bits % 2**64, component) for i, bits, component in actual]
    ) == to_sorted_tuples(
        [
            (row[0], *rest)
            for row, *rest in zip(rows, fingerprints, components, strict=True)
        ]
    )


def test_deduplication_keeps_one_row_per_group(spark, corpus, either_size):
    documents_df = make_documents_df(spark, corpus[0])
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert to_sorted_tuples(deduplicated_df.select("doc_id")) == to_sorted_tuples(
        [[i] for i in (1, 4, 5, 6, 7, 9, 9, -3, None, 100)]
    )


@pytest.mark.parametrize("radius", range(5))
def test_differences_within_radius_match_a_key_and_pass_its_chain_filters(radius):
    plan = HammingSearchPlan(radius)
    segment_masks = [plan.mask(start, (0,)) for start in range(plan.segments)]
    assert sum(segment_masks) == 2**64 - 1
    filters = plan.chain_tests()
    for length in range(1, radius + 2):
        keys = plan.keys(length)
        for diff_segments in {
            tuple(sorted(c)) for c in product(segment_masks, repeat=radius)
        }:
            diff_bits = sum((mask & -mask) << i for i, mask in enumerate(diff_segments))
            assert any(
                not diff_bits & key
                and all(
                    (diff_bits & int(masks[start])).bit_count() <= limit
                    for masks, limit in filters
                )
                for start, key in keys
            )


def test_key_length_grows_with_corpus_size():
    plan = HammingSearchPlan(4)
    lengths = [
        plan.key_length(num_rows) for num_rows in (0, 10**5, 10**7, 10**9, 10**12)
    ]
    assert [(n, len(plan.keys(n))) for n in lengths] == [
        (2, 9),
        (2, 9),
        (3, 18),
        (4, 45),
        (5, 126),
    ]


@pytest.mark.parametrize("key_length, block_rows", [(2, 8), (4, 1000)])
def test_edges_connect_near_duplicates_across_tiles(spark, key_length, block_rows):
    rng = random.Random(3)
    centres = [rng.getrandbits(63) for _ in range(4)]
    fingerprints = sorted(
        {
            c ^ sum(1 << b for b in rng.sample(range(63), n % 7))
            for c in centres
            for n in range(60)
        }
    )
    nodes_df = spark.createDataFrame([[bits] for bits in fingerprints], "node long")
    with configured(spark, SMALL_BATCH_CONF):
        edges = set(
            map(
                frozenset,
                find_near_duplicate_edges(
                    nodes_df, HammingSearchPlan(4), key_length, block_rows
                ).collect(),
            )
        )
    assert brute_force_components(
        fingerprints, lambda i, j: {fingerprints[i], fingerprints[j]} in edges
    ) == (
        brute_force_components(
            fingerprints,
            lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= 4,
        )
    )


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(100, 150)),
        (7000, 7000),
    ]
    components_df = find_connected_components(
        spark.createDataFrame(edges, "node long, other long")
    )
    assert dict(components_df.collect()) == dict.fromkeys(
        range(1, 40), 0
    ) | dict.fromkeys([*range(101, 150), 999], 100)


def test_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (500, 8))
    nearest = lattice.find_nearest_points(points)
    neighbours = lattice.neighbours()
    assert len(neighbours) == 240 and len(set(lattice.compute_probe_offsets())) == 241
    assert (nearest.sum(axis=1) % 2 == 0).all() and (
        nearest % 1 == nearest[:, :1] % 1
    ).all()
    residuals = points - nearest
    assert (
        ((residuals[:, None] - neighbours) ** 2).sum(axis=2).T
        >= (residuals**2).sum(axis=1)
    ).all()


@pytest.mark.parametrize("rows, bucket_rows", [(100, 100), (5000, 500), (10**6, 8000)])
def test_lattice_hash_meets_target_recall_at_similarity_threshold(rows, bucket_rows):
    hasher = lattice.LatticeHash.tuned(rows, bucket_rows, 0.93, recall=0.99)
    bases = np.linalg.qr(np.random.default_rng(1).normal(size=(2000, 64, 2))).Q
    vectors, orthogonal = bases[..., 0], bases[..., 1]

    def find_collisions(others):
        return np.isin(
            hasher.keys(vectors)[1] - hasher.keys(others)[1],
            lattice.compute_probe_offsets(),
        )

    assert (
        find_collisions(0.93 * vectors + math.sqrt(1 - 0.93**2) * orthogonal)
        .any(axis=1)
        .mean()
        > 0.975
    )
    assert find_collisions(orthogonal).mean() * rows < 200


@pytest.mark.parametrize("max_block_rows", [16, 1000])
def test_embedding_edges_and_groups_match_brute_force(spark, max_block_rows):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(5, 24))
    embeddings = centres[np.arange(150) % 5] + rng.normal(0, 0.22, (150, 24))
    base = embeddings[0].tolist()
    valid_rows = [(i, vector, i % 2) for i, vector in enumerate(embeddings.tolist())]
    valid_rows += [
        (0, base, 0),
        (200, base, 0),
        (None, base, 0),
        (201, base, 7),
        (202, [1.0, 2.0], 0),
    ]
    valid_rows += [(203, [1e200, 2e200], 0), (204, [-1.0, -2.0], 0)]
    invalid_vectors = [
        None,
        [],
        [0.0] * 24,
        [None, *base[1:]],
        [math.nan, *base[1:]],
        [-math.inf, *base[1:]],
    ]
    invalid_rows = [
        (300 + i, vector, 0) for i, vector in enumerate(invalid_vectors * 2)
    ]
    invalid_rows += [(400, base, None), (401, base, None)]

    unit_vectors = [
        np.array(vector) / math.hypot(*vector) for _, vector, _ in valid_rows
    ]
    adjacency = np.zeros((len(valid_rows),) * 2, bool)
    for i, j in combinations(range(len(valid_rows)), 2):
        comparable = valid_rows[i][2] == valid_rows[j][2] and len(
            unit_vectors[i]
        ) == len(unit_vectors[j])
        adjacency[i, j] = adjacency[j, i] = (
            comparable and unit_vectors[i] @ unit_vectors[j] >= 0.93
        )
    ids = [row[0] for row in valid_rows]
    components = brute_force_components(ids, lambda i, j: adjacency[i, j])
    expected = [
        (i, n, c, i == c)
        for i, n, c in zip(ids, adjacency.sum(axis=1).tolist(), components)
    ]
    expected += [(i, 0, i, True) for i, _, _ in invalid_rows]

    schema = "vec_id long, embedding array<double>, label int"
    embeddings_df = with_clashing_columns(
        spark.createDataFrame(valid_rows + invalid_rows, schema)
    )
    with configured(spark, SMALL_BATCH_CONF):
        groups_df = group_similar_embeddings(
            embeddings_df, 0.93, recall=1 - 1e-6, max_block_rows=max_block_rows
        )
    assert to_sorted_tuples(groups_df) == to_sorted_tuples(expected)


def test_empty_inputs_produce_no_groups(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).isEmpty()
    empty_df = spark.createDataFrame(
        [], "vec_id long, embedding array<float>, label int"
    )
    assert group_similar_embeddings(empty_df, 0.93).isEmpty()
