"""Tests for spot signatures, their Jaccard similarity, and grouping of matching documents."""

import pytest
from pyspark.sql import functions as F

from ledgerloom.llm.spot_signatures import (
    ANCHOR_WORDS,
    SpotSignatures,
    jaccard_similarity,
)
from ledgerloom.runtime.frames import create_local_df
from tests.compare import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import make_documents_df, generate_prose, replace_random_words


@pytest.mark.parametrize("chain, distance", [(2, 1), (3, 2)])
def test_jaccard_similarity_matches_brute_force(spark, chain, distance):
    spot_signatures = SpotSignatures(chain=chain, distance=distance)
    text = generate_prose(0, 200)
    pairs = [
        (text, replace_random_words(text, num_changes, num_changes))
        for num_changes in (0, 1, 5, 9, 20, 200)
    ]
    pairs += [(text, generate_prose(0, 100)), (text, None)]
    pairs += [("no anchors here", "anchors here"), ("plain words", "Words, plain!")]
    first, second = (spot_signatures.of(F.col(name)) for name in "ab")
    signatures_df = create_local_df(spark, pairs, "a string, b string").select(
        first.alias("a"), second.alias("b")
    )
    actual = signatures_df.select(
        jaccard_similarity(signatures_df.a, signatures_df.b),
        spot_signatures.match(signatures_df.a, signatures_df.b),
    ).collect()

    signature_sets = [
        [
            brute_force.spot_signatures(text, ANCHOR_WORDS, chain, distance)
            for text in pair
        ]
        for pair in pairs
    ]
    assert actual == [
        (len(a & b) / len(a | b), 100 * len(a & b) >= 80 * len(a | b))
        for a, b in signature_sets
    ]


def test_fingerprint_ignores_navigation_boilerplate(spark):
    text = f"{generate_prose(0, 80)} closing words"
    docs_df = make_documents_df(
        spark,
        enumerate([text, f"Home | Shop | Login\n{text}\nHelp | Jobs", None, "?!"]),
    )
    original, with_boilerplate, *without_words = (
        row[1]
        for row in collect_sorted_rows(
            SpotSignatures().fingerprint(docs_df), "doc_id", "fingerprint"
        )
    )
    assert original == with_boilerplate != "" and without_words == ["", ""]


def test_groups_match_brute_force(spark, texts):
    template = generate_prose("template", 150)
    variants = [replace_random_words(template, seed, 8) for seed in range(25)]
    texts = texts | dict(
        enumerate(
            [*variants, *(replace_random_words(text, -1, 2) for text in variants)],
            10_000,
        )
    )
    signature_sets = {
        doc_id: brute_force.spot_signatures(text, ANCHOR_WORDS)
        for doc_id, text in texts.items()
    }
    expected = brute_force.jaccard_components(signature_sets, 80)
    docs_df = make_documents_df(
        spark, [*texts.items(), (10_000, variants[0]), (None, template)]
    )
    assert collect_sorted_rows(SpotSignatures().groups(docs_df)) == sorted(
        expected.items()
    )
