"""Tests for substring deduplication, which removes repeated passages."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm.kernels.words import split_words, hash_windows
from ledgerloom.llm.queries import substring_dedup
from ledgerloom.llm.substrings import RepeatedPassageDetector
from ledgerloom.plain_sql import load_sql
from tests.compare import assert_same_tables, collect_sorted_rows, run_sql
from tests.llm import brute_force
from tests.llm.corpora import collect_by_id, make_documents_df, generate_prose


@settings(derandomize=True, deadline=None)
@given(st.lists(st.none() | st.text("ab\0é \n\x1c\u00a0", max_size=40)))
def test_split_words_matches_regex_and_hashes_whole_words(texts):
    words = split_words(pa.array(["unused", *texts])[1:])
    expected = [brute_force.words(text) for text in texts]
    all_words = [word for doc_words in expected for word in doc_words]
    assert words.strings().to_pylist() == all_words and words.counts.tolist() == list(
        map(len, expected)
    )
    assert (
        len(set(all_words))
        == len(set(words.hashes()))
        == len(set(zip(all_words, words.hashes())))
    )


def test_substring_dedup_matches_brute_force(spark, corpus_dir, texts):
    word_counts = {
        doc_id: len(brute_force.words(text)) for doc_id, text in texts.items()
    }
    expected = {
        doc_id: (
            word_counts[doc_id],
            word_counts[doc_id] - len(remaining_words),
            brute_force.sha256(" ".join(remaining_words)),
        )
        for doc_id, remaining_words in brute_force.remove_duplicate_passages(
            texts, 20
        ).items()
    }
    assert (
        collect_by_id(
            substring_dedup(spark, corpus_dir), "n_words", "n_removed", "kept_sha256"
        )
        == expected
    )


@pytest.mark.parametrize("window, max_prefixes", [(1, 1000), (12, 1000), (12, 3)])
def test_deduplicates_two_word_vocabulary_regardless_of_partitioning(
    spark, window, max_prefixes
):
    rng = random.Random(window)
    texts = {
        doc_id: " ".join(rng.choices("ab", k=rng.randrange(90))) for doc_id in range(40)
    }
    deduplicated_df = RepeatedPassageDetector(window, 50, max_prefixes).remove(
        make_documents_df(spark, texts.items())
    )
    assert {
        doc_id: text.split()
        for doc_id, text in collect_sorted_rows(deduplicated_df, "doc_id", "text")
    } == brute_force.remove_duplicate_passages(texts, window)


def test_skewed_prefixes_are_extended_to_balance_groups(spark):
    text = " ".join(f"of the {word}" for word in generate_prose(0, 4000).split())
    partitioner = RepeatedPassageDetector(group_suffixes=300).partition(
        make_documents_df(spark, [(1, text)])
    )
    hashes = split_words(pa.array([text])).hashes()
    group_ids = partitioner.group_of(
        {
            depth: hash_windows(hashes, depth)[: len(hashes) - 19]
            for depth in (1, 2, 4, 8, 20)
        }
    )
    assert hashes[0] in partitioner.crowded[1] and len(partitioner.crowded[1]) < 20
    assert np.bincount(group_ids.astype(int)).max() < 2 * 300


def test_removes_maximal_spans_and_preserves_remaining_whitespace(spark):
    first = "a b c d e"
    second = "x\n a b c d\te\n\ny  b c d"
    rows = [(1, first), (1, first), (2, second), (2, second), (3, None), (None, first)]
    deduplicated_df = RepeatedPassageDetector(window=3).remove(
        make_documents_df(spark, rows)
    )
    assert collect_sorted_rows(
        deduplicated_df, "doc_id", "text", "n_removed", "removed_spans"
    ) == [
        (None, first, 0, []),
        *[(1, first, 0, [])] * 2,
        *[(2, "x\n y  ", 8, [(1, 6), (7, 10)])] * 2,
        (3, "", 0, []),
    ]


def test_substring_dedup_matches_reference_sql_on_realistic_corpus(spark, data_dirs):
    expected = run_sql(data_dirs["small"], load_sql("substring_dedup"))
    assert_same_tables(substring_dedup(spark, data_dirs["small"]).toArrow(), expected)
