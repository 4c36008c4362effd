"""Corpus preprocessing pipeline: quality filtering, line and near-duplicate removal, decontamination, tokenization.

Each stage takes the session, the previous stage's output and the data directory, which also holds the ``labels``
and ``benchmark`` tables. All stages but the last return exactly ``COLUMNS``, so any extra column is dropped
regardless of its name. Empty input gives empty output. Null text is treated as an empty string, a null ``lang`` or
``source`` passes through, and a row without ``doc_id`` is never treated as a duplicate.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.contamination import ContaminationDetector
from ledgerloom.llm.lines import drop_repeated_lines
from ledgerloom.llm.near_duplicates import NearDuplicateDetector
from ledgerloom.llm.pieces import PieceCodec
from ledgerloom.llm.queries import (
    PIECE_MODEL,
    QUALITY_THRESHOLD,
    read_table,
    resolve_tokenizer_path,
    with_quality_score,
)
from ledgerloom.runtime.workspace import materialize, get_shared_folder

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

_MIN_TEN_CHAR_LINE_PATTERN = r"\S[^\n]{8,}\S"


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality classifier and recompute ``n_chars``. Keep all if none is labelled."""
    scored = with_quality_score(
        docs.select(COLUMNS), read_table(spark, sf_dir, "labels")
    )
    return scored.where(F.col("score") >= QUALITY_THRESHOLD).select(COLUMNS)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that already appear in an earlier document.

    A document that loses lines and is left with only lines too short to compare, as a duplicate is, is dropped.
    """
    deduplicated = drop_repeated_lines(docs.select(COLUMNS))
    retained = deduplicated.where(
        (F.col("n_dropped") == 0) | F.col("text").rlike(_MIN_TEN_CHAR_LINE_PATTERN)
    )
    return retained.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (0.8 similarity, 5-word shingles) and one of identical rows."""
    return NearDuplicateDetector().keep_one(docs.select(COLUMNS))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that copy, quote or paraphrase a benchmark item."""
    flagged = ContaminationDetector().mark(
        docs.select(COLUMNS), read_table(spark, sf_dir, "benchmark")
    )
    return flagged.where(~F.col("contaminated")).select(COLUMNS)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ``ids`` (little-endian uint32) and flag whether the text round-trips."""
    encoded = PieceCodec(spark, resolve_tokenizer_path(PIECE_MODEL)).encode(
        docs.select(COLUMNS), decode_again=True
    )
    round_trips = F.col("decoded") == F.coalesce("text", F.lit(""))
    return encoded.select(
        "doc_id",
        "lang",
        "source",
        "n_chars",
        "n_tokens",
        "ids",
        round_trips.alias("round_trips"),
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", drop_shared_lines),
    ("minhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each output is written as Parquet to the shared folder; only the last is kept."""
    *filter_stages, (_, encode_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with get_shared_folder(spark).scratch() as scratch:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir), scratch)
        return materialize(encode_stage(spark, docs, sf_dir))
