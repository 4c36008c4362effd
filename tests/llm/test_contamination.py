"""Tests for benchmark contamination detection. All questions and answers are synthetic."""

from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm.contamination import ContaminationDetector
from ledgerloom.llm.kernels.sequences import (
    longest_common_substring_length,
    lcs_length,
    lcs_upper_bounds,
)
from ledgerloom.llm.latent import (
    HashedTerms,
    TfIdfVectorizer,
    fit_latent_basis,
    compute_passage_frequencies,
)
from ledgerloom.llm.queries import benchmark_contamination
from ledgerloom.llm.quotes import NgramIndex
from ledgerloom.runtime.frames import create_local_df
from tests.llm.corpora import (
    BENCHMARK,
    collect_by_id,
    make_documents_df,
    generate_prose,
    replace_random_words,
)


def make_benchmark_df(spark, rows):
    return create_local_df(spark, rows, "item_id long, text string, answer string")


@settings(derandomize=True, deadline=None)
@given(st.text("abc", max_size=25), st.text("abcd", max_size=25))
def test_lcs_and_longest_common_substring_match_brute_force(first, second):
    @cache
    def reference_lcs(a, b):
        if not a or not b:
            return 0
        return (
            1 + reference_lcs(a[1:], b[1:])
            if a[0] == b[0]
            else max(reference_lcs(a[1:], b), reference_lcs(a, b[1:]))
        )

    substrings = (
        first[start:end] for end in range(len(first) + 1) for start in range(end + 1)
    )
    assert lcs_length(first, second) == reference_lcs(first, second)
    assert longest_common_substring_length(first, second) == max(
        len(substring) for substring in substrings if substring in second
    )


def test_lcs_length_never_exceeds_upper_bound():
    items = HashedTerms.of(
        pa.array([generate_prose("shared", size) for size in (0, 1, 30, 64, 65, 200)])
    )
    doc_hashes = HashedTerms.of(
        pa.array([replace_random_words(generate_prose("shared", 300), 0, 60)])
    ).hashes
    rng = np.random.default_rng(0)
    item_indices, (starts, ends) = rng.integers(6, size=500), np.sort(
        rng.integers(301, size=(2, 500)), axis=0
    )
    bounds = lcs_upper_bounds(
        items.hashes, items.offsets, item_indices, doc_hashes, starts, ends
    )
    exact_lengths = [
        lcs_length(items[i], doc_hashes[start:end])
        for i, start, end in zip(item_indices, starts, ends)
    ]
    assert (bounds >= exact_lengths).all() and np.median(bounds - exact_lengths) == 0


def test_latent_basis_matches_top_singular_vectors(spark):
    topics = [generate_prose(seed, 25) for seed in range(12)]
    corpus = [
        topic
        for topic, copies in zip(topics, (90, 60, 40, 1, 1))
        for _ in range(copies)
    ]
    docs_df = make_documents_df(spark, enumerate(corpus)).repartition(3)
    item_terms = HashedTerms.of(pa.array(topics))
    all_terms = HashedTerms.of(pa.array(corpus + topics))
    frequencies = compute_passage_frequencies(docs_df, 32)
    assert frequencies[-1] == len(corpus) and frequencies[item_terms.buckets[0]] >= 90

    tf_idf = TfIdfVectorizer.over(item_terms, frequencies)
    basis = fit_latent_basis(
        docs_df,
        tf_idf,
        32,
        tf_idf.vectors(item_terms, item_terms.passages(32, 32)),
        1.0,
        rank=9,
    )
    matrix = tf_idf.vectors(all_terms, all_terms.passages(32, 32)).times(
        np.eye(len(basis), dtype=np.float32)
    )
    singular_vectors = np.linalg.svd(matrix, full_matrices=False).Vh[:3]
    assert np.abs(np.diag(singular_vectors @ basis[:, :3])) == pytest.approx(
        [1, 1, 1], abs=0.02
    )


def test_flags_exactly_the_documents_containing_benchmark_items(
    spark, corpus_dir, texts
):
    items_by_doc = {
        doc_id: [item_id for item_id in BENCHMARK if BENCHMARK[item_id] in (text or "")]
        for doc_id, text in texts.items()
    }
    expected = {
        doc_id: (bool(item_ids), len(item_ids), min(item_ids, default=None))
        for doc_id, item_ids in items_by_doc.items()
    }
    assert (
        collect_by_id(
            benchmark_contamination(spark, corpus_dir),
            "contaminated",
            "n_items",
            "item_id",
        )
        == expected
    )


def test_detects_each_evidence_type_and_ignores_near_misses(spark):
    question = generate_prose("question", 40)
    answer = "seven green herons"
    long_item = generate_prose("long item", 120)
    paraphrase = replace_random_words(question, 0, 16)
    cases = [
        (question.upper().replace(" ", ",\n"), "copy"),
        (replace_random_words(question, 1, 9), "copy"),
        (f"{paraphrase} It is: Seven green herons!", "answer"),
        (f"{paraphrase} It is: seven grey herons!", None),
        (" ".join(long_item.split()[50:66]), "quote"),
        (" ".join(long_item.split()[50:60]), None),
        (" ".join(sorted(question.split())), None),
        (f"{answer} too short", None),
    ]
    docs_df = make_documents_df(
        spark,
        [
            (i, f"{generate_prose(i, 77)} {text} {generate_prose(-i, 30)}")
            for i, (text, _) in enumerate(cases)
        ],
    )
    items = [
        *[(1, question, answer)] * 2,
        (None, long_item, None),
        (3, "too short", None),
        (4, None, None),
    ]
    actual = collect_by_id(
        ContaminationDetector().mark(docs_df, make_benchmark_df(spark, items)), "leaks"
    )
    for i, (_, evidence) in enumerate(cases):
        assert [leak.evidence for leak in actual[i][0]] == (
            [evidence] if evidence else []
        )


def test_detects_minimum_length_quote_at_any_item_and_document_offset(spark):
    items = {
        item_id: generate_prose(f"quoted {item_id}", 40).split()
        for item_id in range(60)
    }
    quote_length = ContaminationDetector.quote_terms
    quotes = [
        (item_id, words[i : i + quote_length])
        for item_id, words in items.items()
        for i in range(len(words) - quote_length + 1)
    ]
    texts = (
        " ".join([generate_prose(i, 20 + i % 17), *quote, generate_prose(-i, 30)])
        for i, (_, quote) in enumerate(quotes)
    )
    benchmark_df = make_benchmark_df(
        spark, [(item_id, " ".join(words), None) for item_id, words in items.items()]
    )
    actual = collect_by_id(
        ContaminationDetector().mark(
            make_documents_df(spark, enumerate(texts)), benchmark_df
        ),
        "leaks.item_id",
    )
    assert [
        i for i, (item_id, _) in enumerate(quotes) if actual[i] != ([item_id],)
    ] == []


def test_frequent_terms_stay_in_vocabulary_with_lower_idf():
    terms = HashedTerms.of(pa.array(["frequent rare"]))
    frequent, rare = terms.buckets
    frequencies = np.zeros(terms.buckets.max() + 2)
    frequencies[[frequent, rare, -1]] = 50_000, 3, 100_000
    tf_idf = TfIdfVectorizer.over(terms, frequencies)
    assert (
        set(tf_idf.vocabulary) == set(terms.hashes)
        and 0 < tf_idf.idf[frequent] < tf_idf.idf[rare]
    )


def test_detects_every_occurrence_of_high_frequency_quotes_and_short_items(spark):
    items = {
        1: generate_prose("widely quoted", 60),
        2: generate_prose("short and widespread", 7),
    }
    words = items[1].split()
    cases = [
        (words[21:34], [(1, "quote")]),
        ([items[2]], [(2, "copy")]),
        (["not", *words[40:52], "quite"], []),
    ]
    texts = (
        " ".join(
            [
                generate_prose(i, i % 40),
                *cases[i % 3][0],
                generate_prose(f"end {i}", i % 31),
            ]
        )
        for i in range(6000)
    )
    benchmark_df = make_benchmark_df(spark, [(*item, None) for item in items.items()])
    leaks_by_doc = collect_by_id(
        ContaminationDetector().mark(
            make_documents_df(spark, enumerate(texts)), benchmark_df
        ),
        "leaks",
    )
    actual = {
        i: [(leak.item_id, leak.evidence) for leak in leaks]
        for i, (leaks,) in leaks_by_doc.items()
    }
    assert Counter(i % 3 for i in range(6000) if actual[i] == cases[i % 3][1]) == {
        0: 2000,
        1: 2000,
        2: 2000,
    }


@settings(derandomize=True, deadline=None)
@given(
    st.lists(st.text("ab", min_size=1, max_size=9), max_size=4),
    st.lists(st.text("abc", max_size=14), max_size=4),
)
def test_ngram_index_finds_all_occurrences(items, texts):
    def hash_terms(sequences):
        return HashedTerms.of(pa.array(map(" ".join, sequences), pa.string()))

    ngrams = [
        (item_idx, offset, item[offset : offset + 4])
        for item_idx, item in enumerate(items)
        for offset in range(max(len(item) - 3, 1))
    ]
    positions = [
        (row, pos) for row, text in enumerate(texts) for pos in range(len(text))
    ]
    expected = {
        (row, item_idx, pos - offset)
        for row, pos in positions
        for item_idx, offset, ngram in ngrams
        if texts[row].startswith(ngram, pos)
    }
    assert {
        match
        for index in NgramIndex.of(hash_terms(items), 4)
        for match in index.places(hash_terms(texts))
    } == expected


def test_low_rank_space_recalls_paraphrased_items_across_blocks(spark):
    items = {
        item_id: generate_prose(f"many {item_id}", 15 + item_id % 50)
        for item_id in range(1600)
    }
    contaminated_texts = {
        i: f"{generate_prose(i, i % 90)} {replace_random_words(item, i, len(item.split()) // 5)}"
        for i, item in items.items()
    }
    docs_df = make_documents_df(
        spark,
        [
            *contaminated_texts.items(),
            *((-i, generate_prose(f"clean {i}", 300)) for i in range(1, 200)),
        ],
    )
    flagged_df = ContaminationDetector().mark(
        docs_df, make_benchmark_df(spark, [(*item, None) for item in items.items()])
    )
    actual = {
        doc_id: [leak.item_id for leak in leaks]
        for doc_id, (leaks,) in collect_by_id(flagged_df, "leaks").items()
        if leaks
    }
    assert sum(map(len, items.values())) > ContaminationDetector.block_bytes
    assert all(item_ids == [doc_id] for doc_id, item_ids in actual.items()) and len(
        actual
    ) >= 0.99 * len(items)
