"""Tests for cross-document line deduplication and the Bloom filters that select duplicate candidates."""

import pytest
from pyspark.sql import functions as F

from ledgerloom.llm.bloom import SeenTwice
from ledgerloom.llm.lines import drop_repeated_lines
from ledgerloom.llm.queries import line_dedup
from ledgerloom.plain_sql import load_sql
from tests.compare import assert_same_tables, collect_sorted_rows, run_sql
from tests.llm import brute_force
from tests.llm.corpora import collect_by_id, make_documents_df


def test_bloom_filter_finds_all_duplicates_with_few_false_positives(spark):
    df = spark.range(0, 41_000, numPartitions=5).select(
        (F.col("id") % 40_000).alias("value")
    )
    candidates_df = SeenTwice.of(df, F.xxhash64("value"), 41_000).suspects(
        df, F.xxhash64("value"), broadcast=True
    )
    values = [value for (value,) in candidates_df.collect()]
    assert (
        sum(value < 1000 for value in values) == 2000
        and len(values) < 2000 + 39_000 / 100
    )


def test_line_dedup_matches_brute_force(spark, corpus_dir, texts):
    line_counts = {
        doc_id: (text or "").count("\n") + 1 for doc_id, text in texts.items()
    }
    expected = {
        doc_id: (
            line_counts[doc_id],
            line_counts[doc_id] - len(kept_lines),
            brute_force.sha256("\n".join(kept_lines)),
        )
        for doc_id, kept_lines in brute_force.remove_duplicate_lines(texts).items()
    }
    assert (
        collect_by_id(
            line_dedup(spark, corpus_dir), "n_lines", "n_dropped", "kept_sha256"
        )
        == expected
    )


def test_result_is_unchanged_when_filter_is_too_large_to_broadcast(spark, texts):
    deduped_df = drop_repeated_lines(
        make_documents_df(spark, texts.items()), max_filter_bytes=0
    )
    assert collect_by_id(deduped_df, "text") == {
        doc_id: ("\n".join(kept_lines),)
        for doc_id, kept_lines in brute_force.remove_duplicate_lines(texts).items()
    }


@pytest.mark.parametrize("max_filter_bytes", [0, 1000])
def test_rows_with_same_or_null_id_are_not_deduplicated_against_each_other(
    spark, max_filter_bytes
):
    line = "a line of some length"
    rows = [
        (None, line),
        (1, line),
        (1, line),
        (1, f"{line}\n{line}"),
        (2, f"x\n{line}"),
        (2, f"{line}\ny"),
        (3, None),
    ]
    deduped_df = drop_repeated_lines(
        make_documents_df(spark, rows), max_filter_bytes=max_filter_bytes
    )
    expected = [(*row, []) for row in rows[:4]] + [
        (2, "x", [1]),
        (2, "y", [0]),
        (3, "", []),
    ]
    assert (
        collect_sorted_rows(deduped_df, "doc_id", "text", "dropped_lines") == expected
    )


def test_line_dedup_matches_reference_sql_on_realistic_corpus(spark, data_dirs):
    expected = run_sql(data_dirs["small"], load_sql("line_dedup"))
    assert_same_tables(line_dedup(spark, data_dirs["small"]).toArrow(), expected)
