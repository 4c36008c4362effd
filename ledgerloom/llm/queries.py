"""Queries that run the corpus operators with production settings, given a Spark session and a data directory.

The directory contains the ``documents``, ``labels``, ``benchmark`` and ``pages`` tables, each as ``<name>.parquet``.
Tokenizer files are loaded from the directory set in the ``TOKENIZER_DIR`` environment variable. Texts and token ids
are reported as digests, so that runs are cheap to compare.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.contamination import ContaminationDetector
from ledgerloom.llm.documents import text_or_empty
from ledgerloom.llm.lines import drop_repeated_lines
from ledgerloom.llm.near_duplicates import NearDuplicateDetector
from ledgerloom.llm.pieces import PieceCodec
from ledgerloom.llm.quality import FeatureExtractor, QualityModel
from ledgerloom.llm.substrings import RepeatedPassageDetector
from ledgerloom.llm.token_files import read_tokens, write_tokens
from ledgerloom.llm.url_filters import (
    ALLOW,
    BLOCK,
    apply_url_rules,
    create_rule_table,
    build_blocked_host_rules,
)
from ledgerloom.runtime.workspace import create_workspace

QUALITY_THRESHOLD = 0.7

# Crawl-specific rules for sites and path prefixes. They take precedence over the general host blocklist.
SITE_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}
_SITE_RULE_PRIORITY = 1

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out to evaluate the quality model."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def with_quality_score(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` and add ``score`` from a model trained on the ``quality`` labels that are not held out.

    Length is the only metadata feature, since language or source would bias scores towards entire languages or sources.
    """
    docs = docs.withColumn("n_chars", F.length(text_or_empty()).cast("long"))
    train_labels = labels.where(~is_held_out()).select(
        "doc_id", F.col("quality").alias("label")
    )
    return QualityModel.fit(
        docs, train_labels, FeatureExtractor(magnitudes=["n_chars"])
    ).score(docs)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, whether it meets the threshold, and whether its label was held out."""
    scored = with_quality_score(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, based on four-word shingles, and whether the document is kept."""
    return (
        NearDuplicateDetector(shingle_words=4)
        .groups(read_table(spark, data_dir, "documents"))
        .drop("variant")
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word passages and return each document's removed word count and a digest of the remaining words."""
    deduplicated = RepeatedPassageDetector(window=20).remove(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalized_text = F.trim(F.regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's URL filter verdict. ``pattern`` is the deciding rule; ``rule`` is set only for site rules."""
    site_rules = [
        (pattern, action, _SITE_RULE_PRIORITY) for pattern, action in SITE_RULES.items()
    ]
    verdicts = apply_url_rules(
        read_table(spark, data_dir, "pages"),
        create_rule_table(spark, site_rules + build_blocked_host_rules()),
    )
    site_rule = F.when(F.col("priority") == _SITE_RULE_PRIORITY, F.col("pattern"))
    return verdicts.select(
        "page_id", "host", "path", site_rule.alias("rule"), "verdict", "pattern"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across documents and return each one's dropped line count and a digest of the remaining text."""
    deduplicated = drop_repeated_lines(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of leaked benchmark items, and highest-overlap item."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    top_match_columns = (
        F.get("leaks", 0)[name].alias(name)
        for name in ("item_id", "overlap", "evidence")
    )
    n_items = F.size("leaks").cast("long").alias("n_items")
    return (
        ContaminationDetector()
        .mark(docs, benchmark)
        .select("doc_id", "contaminated", n_items, *top_match_columns)
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset, token count and checksum."""
    folder = create_workspace(spark, "tokens")
    write_tokens(
        read_table(spark, data_dir, "documents"),
        folder,
        resolve_tokenizer_path(WORD_TOKENIZER),
        END_OF_DOCUMENT,
    )
    return read_tokens(folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of the token ids and the decoded text."""
    codec = PieceCodec(spark, resolve_tokenizer_path(PIECE_MODEL))
    return codec.encode(
        read_table(spark, data_dir, "documents"), decode_again=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
