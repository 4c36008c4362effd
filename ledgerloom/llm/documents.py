"""Compact document keys that avoid carrying the full text, and column expressions shared by several operators."""

import uuid
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An id should identify one text. If several texts share an id, the text hash keeps their results separate.
DOCUMENT_KEY = ("doc_id", "variant")


def temp_column_name() -> str:
    """Return a unique column name that will not collide with existing columns."""
    return f"_{uuid.uuid4().hex}"


def text_variant_hash() -> Column:
    return F.hash("text")


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def select_keyed_text(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the ``DOCUMENT_KEY`` columns, ``text`` and any ``extra_cols``."""
    return docs.select(
        F.col("doc_id").cast("long"),
        text_variant_hash().alias("variant"),
        "text",
        *extra_cols,
    )


def select_docs_with_id(docs: DataFrame) -> DataFrame:
    """Select ``DOCUMENT_KEY`` and ``text`` for rows with a non-null id, since only those rows can be ordered."""
    return select_keyed_text(docs).where(F.col("doc_id").isNotNull())


def join_document_result(
    docs: DataFrame, results: DataFrame, col_name: str
) -> DataFrame:
    """Left join column ``col_name`` from ``results`` onto ``docs``, replacing any existing column of that name.

    ``results`` must have at most one row per ``DOCUMENT_KEY``. Unmatched documents get null.
    """
    id_col = temp_column_name()
    hash_col = temp_column_name()
    results = results.select(*DOCUMENT_KEY, col_name).toDF(id_col, hash_col, col_name)
    join_condition = (F.col("doc_id") == F.col(id_col)) & (
        text_variant_hash() == F.col(hash_col)
    )
    # Avoid a broadcast join: position arrays grow with the corpus and take far more memory than their stored size.
    return (
        docs.drop(col_name)
        .join(results.hint("merge"), join_condition, "left")
        .drop(id_col, hash_col)
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once. Spark would otherwise recompute it per lambda call."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)
