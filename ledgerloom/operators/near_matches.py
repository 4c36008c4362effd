"""Fuzzy matching of strings at Levenshtein distance 1, without pairwise comparison."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.joins import join_group_values


def build_one_edit_edges(texts: DataFrame) -> DataFrame:
    """Build edges (``a``, ``b``) of ``id`` values that connect all distinct ``text`` values at edit distance 1.

    Two strings are one edit apart if and only if they match the same *pattern*: the longer string with one character
    replaced by an optional wildcard. All strings matching a pattern are one edit from each other, so linking each to
    the minimum id connects them with a linear number of edges. The matches per pattern are bounded by the alphabet
    size.

    A string of length n has about 2n patterns of that length. To avoid generating them all, a blocking step first
    narrows the wildcard position to segments of about sqrt(n) characters whose prefix and suffix are shared with
    another string. That step compares hashes, where a collision only costs time; patterns are compared in full.
    """
    text_length = F.length("text")
    width = F.col("width")
    segments = (
        texts.withColumn("length", F.explode(F.array(text_length, text_length + 1)))
        .withColumn("width", F.ceil(F.sqrt("length")).cast("int"))
        .withColumn(
            "start", F.explode(F.sequence(F.lit(0), F.col("length") - 1, width))
        )
        .withColumn("end", F.least(F.col("start") + width, "length"))
        .withColumn(
            "context",
            F.xxhash64("length", *_prefix_and_suffix(F.col("start"), F.col("end"))),
        )
        .select("id", "length", "start", "end", "context")
    )
    shared_contexts = (
        segments.groupBy("context").count().where(F.col("count") > 1).select("context")
    )
    wildcard_pos = F.col("place")
    patterns = (
        join_group_values(segments, shared_contexts, ["context"], "semi")
        .join(texts, "id")
        .withColumn("place", F.explode(F.sequence("start", F.col("end") - 1)))
        .select("id", *_prefix_and_suffix(wildcard_pos, wildcard_pos + 1))
    )
    min_id = F.min("id").over(Window.partitionBy("before", "after"))
    return (
        patterns.select(F.col("id").alias("a"), min_id.alias("b"))
        .where(F.col("a") != F.col("b"))
        .distinct()
    )


def _prefix_and_suffix(start: Column, end: Column) -> tuple[Column, Column]:
    """Return the text before and after the wildcard range [start, end) in a pattern of ``length`` characters."""
    return F.left("text", start).alias("before"), F.right(
        "text", F.col("length") - end
    ).alias("after")
