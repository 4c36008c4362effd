"""Tests for SuperMinHash signatures and near-duplicate grouping."""

import numpy as np
import pyarrow as pa
import pytest

from ledgerloom.llm.batches import map_groups
from ledgerloom.llm.kernels.ragged import counts_to_offsets
from ledgerloom.llm.kernels.superminhash import (
    EMPTY_SLOT,
    draw_permutation_step,
    build_shingle_sets,
    compute_signatures,
    find_spanning_edges,
)
from ledgerloom.llm.near_duplicates import NearDuplicateDetector
from ledgerloom.llm.queries import near_duplicate_groups
from tests.compare import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    generate_prose,
    replace_random_words,
)


def random_elements(seed, *shape):
    return np.random.default_rng(seed).integers(2**64, size=shape, dtype=np.uint64)


def test_early_termination_matches_full_permutation_signatures():
    offsets = counts_to_offsets([0, 1, 3, 40, 0, 70_000, 2])
    size = 16
    elements = random_elements(0, offsets[-1])
    permutations = np.tile(np.arange(size), (len(elements), 1))
    slot_values = np.zeros(permutations.shape, np.uint64)
    rows = np.arange(len(elements))
    for rank in range(size):
        swap_indices, values = draw_permutation_step(elements, rank, size)
        permutations[rows, rank], permutations[rows, swap_indices] = (
            permutations[rows, swap_indices],
            permutations[rows, rank],
        )
        slot_values[rows, permutations[:, rank]] = values
    expected = [
        slot_values[start:end].min(axis=0, initial=EMPTY_SLOT)
        for start, end in zip(offsets, offsets[1:])
    ]
    assert (compute_signatures(elements, offsets, size) == expected).all()


def test_jaccard_estimate_is_unbiased_with_lower_variance_than_minhash():
    trials, size = 1500, 128
    unions = random_elements(1, trials, 20)
    offsets = np.arange(trials + 1) * 15
    first, second = (
        compute_signatures(subset.ravel(), offsets, size)
        for subset in (unions[:, :15], unions[:, 5:])
    )
    estimates = (first == second).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.65 * 0.25 / size


def test_edge_requires_similarity_at_or_above_threshold():
    texts = pa.array(
        [
            "a b c d e f g h i",
            "a b c d e f g h j",
            "k l m n o p q r s",
            "k l m n o p q r t u",
        ]
    )
    assert find_spanning_edges(*build_shingle_sets(texts, 1), np.arange(4), 80) == [
        (0, 1)
    ]


def test_groups_match_brute_force(spark, corpus_dir, texts):
    shingle_sets = {
        doc_id: brute_force.shingles(text, 4) for doc_id, text in texts.items()
    }
    expected = {
        doc_id: (len(shingle_sets[doc_id]), component_id, doc_id == component_id)
        for doc_id, component_id in brute_force.jaccard_components(
            shingle_sets, 80
        ).items()
    }
    assert (
        collect_by_id(
            near_duplicate_groups(spark, corpus_dir),
            "n_shingles",
            "component_id",
            "kept",
        )
        == expected
    )
    assert 5 < sum(not is_kept for *_, is_kept in expected.values()) < 20


def test_buckets_spanning_multiple_tiles_lose_no_edges(spark):
    template = generate_prose("template", 150)
    cluster_base = generate_prose("crowd", 300)
    variants = [replace_random_words(template, seed, 4) for seed in range(30)]
    near_duplicates = [
        replace_random_words(text, -seed - 1, 1) for seed, text in enumerate(variants)
    ]
    texts = dict(
        enumerate(
            [
                *variants,
                *near_duplicates,
                *(
                    replace_random_words(cluster_base, seed, seed % 9)
                    for seed in range(120)
                ),
            ]
        )
    )
    expected = brute_force.jaccard_components(
        {doc_id: brute_force.shingles(text, 5) for doc_id, text in texts.items()}, 80
    )
    groups_df = NearDuplicateDetector(tile_shingles=1500).groups(
        make_documents_df(spark, texts.items())
    )
    assert dict(collect_sorted_rows(groups_df, "doc_id", "component_id")) == expected
    assert 15 < len(set(expected.values())) < 70


@pytest.mark.parametrize("fillings", [(), (0, 3, 12)])
def test_templated_pages_are_distinguished_without_all_pairs_comparison(
    spark, monkeypatch, fillings
):
    template = generate_prose("template", 104)
    row_counts = []
    pages = [
        f"{template} {generate_prose(seed, 16 + seed % 24)}" for seed in range(400)
    ]
    near_duplicates = [f"{page} again" for page in pages[:20]]
    boilerplate_pages = [
        f"{template} {generate_prose(-seed, count)}"
        for seed, count in enumerate(fillings, 1000)
    ]
    texts = dict(enumerate([*pages, *near_duplicates, *boilerplate_pages]))

    def map_groups_spy(df, *args):
        row_counts.append(df.count())
        return map_groups(df, *args)

    monkeypatch.setattr("ledgerloom.llm.near_duplicates.map_groups", map_groups_spy)
    groups_df = NearDuplicateDetector(tile_shingles=2560).groups(
        make_documents_df(spark, texts.items())
    )
    expected = brute_force.jaccard_components(
        {doc_id: brute_force.shingles(text, 5) for doc_id, text in texts.items()}, 80
    )
    assert dict(collect_sorted_rows(groups_df, "doc_id", "component_id")) == expected
    first_pass_count, second_pass_count = row_counts
    assert second_pass_count <= first_pass_count


def test_keeps_one_row_per_group_and_preserves_null_texts_and_ids(spark):
    text = generate_prose(0, 30)
    rows = [
        (1, text),
        (1, text),
        (1, "shorter"),
        (2, text),
        (3, None),
        (4, None),
        (None, text),
        (None, text),
    ]
    deduplicated_df = NearDuplicateDetector().keep_one(make_documents_df(spark, rows))
    assert collect_sorted_rows(deduplicated_df) == [
        (None, text),
        (None, text),
        (1, text),
        (3, None),
        (4, None),
    ]
