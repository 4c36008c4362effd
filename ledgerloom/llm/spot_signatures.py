"""SpotSigs document fingerprinting (Theobald, Siddharth and Paepcke, 2008), using only DataFrame functions.

Stop words such as "the" are frequent in prose but rare in menus and advertisements. A *spot signature* combines one
such anchor word with the chain of content words that follows it, so a text's signature set characterizes its prose.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.documents import select_docs_with_id, bind_once
from ledgerloom.operators.graphs import connected_components
from ledgerloom.operators.joins import join_group_values
from ledgerloom.operators.ordered import last_row_per_group
from ledgerloom.runtime.workspace import materialize, get_shared_folder

# Articles, conjunctions, prepositions and forms of "to be" in English, French, German and Spanish.
ANCHOR_WORDS = tuple("""
    a an and are as at be by for from in is it of on that the this to was were with
    au dans de des du en est et la le les par pas pour que qui sur un une
    als auf das dem den der die ein eine für im ist mit nicht sich und von zu
    al con del el es las lo los no para por se su una y
    """.split())

_SIGNATURE_BITS = 48
_ENTRIES_PER_SLICE = 1000


@dataclass(frozen=True)
class SpotSignatures:
    """Computes spot signatures and clusters near-duplicate documents.

    A signature covers the last of a run of ``anchors`` and the next ``chain`` content words, ``distance`` apart.
    Two texts *match* if the Jaccard similarity of their signature sets is at least ``percent``.
    """

    anchors: Sequence[str] = ANCHOR_WORDS
    chain: int = 2
    distance: int = 1
    percent: int = 80

    def of(self, text: Column) -> Column:
        """Return a text's sorted, distinct signature hashes. Words are case-insensitive runs of letters and digits.

        Falls back to hashing individual words if no content word follows an anchor. A null text or a text without
        words has no signatures.
        """

        def hash_chains(words: Column, content_positions: Column) -> Column:
            def hash_chain(position: Column, index: Column) -> Column:
                chain_words = (
                    F.get(words, F.get(content_positions, index + step * self.distance))
                    for step in range(self.chain)
                )
                follows_anchor = (
                    position
                    - F.coalesce(F.get(content_positions, index - 1), F.lit(-1))
                    > 1
                )
                return F.when(
                    follows_anchor, _hash_signature(words[position - 1], *chain_words)
                )

            return F.array_compact(F.transform(content_positions, hash_chain))

        def extract_signatures(words: Column) -> Column:
            positions = F.transform(
                words,
                lambda word, position: F.when(~word.isin(*self.anchors), position),
            )
            chain_hashes = bind_once(
                F.array_compact(positions),
                lambda content_positions: hash_chains(words, content_positions),
            )
            word_hashes = F.transform(words, lambda word: _hash_signature(word))
            return bind_once(
                chain_hashes,
                lambda hashes: F.when(F.size(hashes) > 0, hashes).otherwise(
                    word_hashes
                ),
            )

        words = F.regexp_extract_all(
            F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{N}\p{M}]+"), 0
        )
        return F.sort_array(F.array_distinct(bind_once(words, extract_signatures)))

    def fingerprint(self, docs: DataFrame) -> DataFrame:
        """Add the ``signatures`` of ``text`` and their string form, ``fingerprint``, independently for each row."""
        with_signatures = docs.withColumn("signatures", self.of(F.col("text")))
        return with_signatures.withColumn(
            "fingerprint", format_signatures(F.col("signatures"))
        )

    def length_class(self, size: Column) -> Column:
        """Return the length class for a set of ``size``. Matching sets are in the same or adjacent classes."""
        log_base = math.log(100 / self.percent + 0.01)
        return F.floor(F.log(F.greatest(size, F.lit(1))) / log_base).cast("int")

    def match(self, left: Column, right: Column) -> Column:
        """Return whether two sets match, skipping the intersection if their length classes or sizes rule it out."""
        sizes = F.size(left), F.size(right)
        classes_compatible = (
            F.abs(self.length_class(sizes[0]) - self.length_class(sizes[1])) <= 1
        )
        overlap = F.size(F.array_intersect(left, right))
        return (
            classes_compatible
            & self._reaches(F.least(*sizes), *sizes)
            & self._reaches(overlap, *sizes)
        )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return one row per ``doc_id`` with its ``group_id``, the minimum id in its connected component of matches.

        No match is missed. Rows with a null id are dropped, and duplicate ids keep the text with the greatest hash.
        A text without signatures forms a singleton group. Bucket members are first compared with the bucket's first
        member, then those outside its largest group are compared with all others. This keeps the cost linear in the
        size of a near-duplicate cluster.
        """
        with get_shared_folder(docs.sparkSession).scratch() as scratch:
            signature_sets = select_docs_with_id(docs).select(
                "doc_id", "variant", self.of(F.col("text")).alias("set")
            )
            signature_sets = materialize(
                last_row_per_group(signature_sets, ["doc_id"], ["variant"]).drop(
                    "variant"
                ),
                scratch,
            )
            digests = signature_sets.where(F.size("set") > 0).select(
                "doc_id", F.sha2(format_signatures(F.col("set")), 256).alias("digest")
            )
            canonical_ids = join_group_values(
                digests,
                digests.groupBy("digest").agg(F.min("doc_id").alias("id")),
                ["digest"],
            )
            canonical_ids = materialize(canonical_ids.drop("digest"), scratch)
            distinct_sets = signature_sets.join(
                canonical_ids.where("id = doc_id"), "doc_id"
            ).select("id", "set")

            entries = materialize(self._entries(distinct_sets), scratch)
            pivot_pairs = entries.select("id", F.col("first").alias("other")).where(
                "id != other"
            )
            edges = materialize(self._verified(pivot_pairs, distinct_sets), scratch)
            edges = edges.unionByName(
                self._verified(
                    self._unsettled(_assign_groups(entries, edges)), distinct_sets
                )
            )
            assignments = signature_sets.select("doc_id").join(
                _assign_groups(canonical_ids, edges), "doc_id", "left"
            )
            return materialize(
                assignments.select(
                    "doc_id", F.coalesce("group", "doc_id").alias("group_id")
                )
            )

    def _reaches(
        self, overlap: Column, left_size: Column, right_size: Column
    ) -> Column:
        return (
            overlap.cast("long") * (100 + self.percent)
            >= (left_size.cast("long") + right_size) * self.percent
        )

    def _entries(self, signature_sets: DataFrame) -> DataFrame:
        """Build the inverted index, with one ``bucket`` per signature and length class.

        Each set is indexed under its own class and the next. Prefix filtering limits the entries: with signatures
        ordered rarest first, matching sets share one among the first few of each, so only those are indexed.
        ``rest`` is the number of signatures in the set from the indexed one onward.
        """
        postings = signature_sets.select(
            "id", F.size("set").alias("size"), F.explode("set").alias("signature")
        )
        shared_signatures = (
            postings.groupBy("signature").count().where(F.col("count") > 1)
        )
        frequency_window = Window.partitionBy("id").orderBy(
            F.desc("count"), "signature"
        )
        length_class = self.length_class(F.col("size"))
        entries = (
            join_group_values(postings, shared_signatures, ["signature"])
            .withColumn("rest", F.row_number().over(frequency_window))
            .where(F.col("rest") * 100.0 >= F.col("size") * float(self.percent))
            .withColumn("class", F.explode(F.array(length_class, length_class + 1)))
            .select(
                "id", "size", "rest", F.xxhash64("signature", "class").alias("bucket")
            )
        )
        buckets = entries.groupBy("bucket").agg(
            F.min("id").alias("first"), F.count("*").alias("members")
        )
        return join_group_values(
            entries, buckets.where(F.col("members") > 1), ["bucket"]
        )

    def _unsettled(self, entries: DataFrame) -> DataFrame:
        """Return candidate pairs that share a bucket, are in different groups and have enough signatures left to match."""
        largest_groups = entries.groupBy("bucket", "group").count().groupBy("bucket")
        largest_groups = largest_groups.agg(
            F.max_by("group", F.struct("count", "group")).alias("largest")
        )
        num_slices = F.ceil(F.col("members") / _ENTRIES_PER_SLICE)
        outside_largest = join_group_values(entries, largest_groups, ["bucket"]).where(
            "group != largest"
        )
        outside_largest = outside_largest.withColumn(
            "slice", F.explode(F.sequence(F.lit(0), num_slices - 1))
        ).alias("outsider")
        members = entries.withColumn(
            "slice", F.pmod(F.xxhash64("id"), num_slices)
        ).alias("member")
        can_match = self._reaches(
            F.least("outsider.rest", "member.rest"),
            F.col("outsider.size"),
            F.col("member.size"),
        )
        pairs = (
            outside_largest.join(members, ["bucket", "slice"])
            .where("outsider.group != member.group")
            .where(can_match)
        )
        id_cols = "outsider.id", "member.id"
        return pairs.select(
            F.greatest(*id_cols).alias("id"), F.least(*id_cols).alias("other")
        )

    def _verified(self, pairs: DataFrame, signature_sets: DataFrame) -> DataFrame:
        candidates = (
            pairs.distinct()
            .join(signature_sets, "id")
            .join(signature_sets.toDF("other", "other_set"), "other")
        )
        return (
            candidates.where(self.match(F.col("set"), F.col("other_set")))
            .select("id", "other")
            .toDF("a", "b")
        )


def format_signatures(signatures: Column) -> Column:
    """Format signatures as a space-separated hexadecimal string."""
    return F.array_join(
        F.transform(signatures, lambda signature: F.hex(signature)), " "
    )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two signature sets, or 1 if both are empty."""
    overlap = F.size(F.array_intersect(left, right))
    return F.coalesce(
        bind_once(overlap, lambda n: F.try_divide(n, F.size(left) + F.size(right) - n)),
        F.lit(1.0),
    )


def _hash_signature(*words: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*words), 64 - _SIGNATURE_BITS)


def _assign_groups(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``group``, the connected component of each ``id`` in ``edges``, defaulting to the id itself."""
    return df.join(connected_components(edges), "id", "left").withColumn(
        "group", F.coalesce("component", "id")
    )
