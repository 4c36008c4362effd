"""Near-duplicate detection using SuperMinHash signatures, LSH banding, exact verification and union-find.

1. Documents with identical shingle sets are represented by the one with the smallest id.
2. Representatives whose signatures match on a band share an LSH bucket.
3. Buckets with the same smallest id form one candidate block (the ``arena`` column), verified on full shingle sets.
   A large block is split into tiles that are each compared only with that smallest-id document, so a large cluster
   of near-duplicates is linked in linear time.
4. If a split bucket still spans several groups, the members outside its largest group become probe documents (the
   ``guest`` column) and are compared with all of its tiles. When there are many, as with templated pages, those that
   share too few shingles with other groups to reach the threshold are pruned first.

Any two documents in a bucket are therefore compared, already connected or provably below the threshold, and candidate
pairs are never materialised.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.batches import Columns, map_groups, map_texts
from ledgerloom.llm.documents import (
    DOCUMENT_KEY,
    select_docs_with_id,
    temp_column_name,
    text_variant_hash,
)
from ledgerloom.llm.kernels.ragged import (
    from_binary,
    parent_indices,
    segment_sums,
    to_binary,
    to_list_array,
)
from ledgerloom.llm.kernels.superminhash import (
    compute_band_keys,
    build_shingle_sets,
    compute_signatures,
    find_spanning_edges,
)
from ledgerloom.llm.kernels.words import mix64
from ledgerloom.operators.graphs import connected_components
from ledgerloom.operators.joins import broadcast_if_small, join_group_values
from ledgerloom.operators.ordered import last_row_per_group, top_n_per_group
from ledgerloom.runtime.folders import Folder
from ledgerloom.runtime.workspace import materialize, get_shared_folder

# Each set counts as at least this many shingles when sizing tiles, which also bounds the documents per tile.
_MIN_WEIGHT = 256
_SMALL_TILE_DOCUMENTS = 128


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Links documents whose sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``percent``.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than ``shingle_words`` is a single
    shingle; null or blank text has no shingles and never matches. With the default bands, the false negative rate for
    a pair at exactly 80 percent is about three in a million. ``tile_shingles`` controls per-task memory and does not
    affect the result.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 42
    band_slots: int = 6
    tile_shingles: int = 1 << 19

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return one row per ``doc_id`` with ``n_shingles``, ``component_id`` (the smallest connected id) and ``kept``.

        Rows with a null id are excluded. Rows that share an id are treated as one document, using the text with the
        most shingles; ``variant`` is the hash of that text.
        """
        with get_shared_folder(docs.sparkSession).scratch() as scratch:
            schema = "doc_id long, variant int, n_shingles long, digest binary, buckets array<long>"
            sketches = map_texts(select_docs_with_id(docs), self._sketch, schema)
            sketches = materialize(
                last_row_per_group(sketches, ["doc_id"], ["n_shingles", "variant"]),
                scratch,
            )
            non_empty = sketches.where(F.col("n_shingles") > 0)
            merges = self._merges(
                docs,
                top_n_per_group(non_empty, ["digest"], ["doc_id"], 1, "rank"),
                scratch,
            )

            representative_ids = non_empty.groupBy("digest").agg(
                F.min("doc_id").alias("first")
            )
            groups = join_group_values(
                sketches.drop("buckets"), representative_ids, ["digest"], "left"
            )
            groups = groups.withColumn("group", F.coalesce("first", "doc_id"))
            for merge in merges:
                groups = _apply_group_merges(groups, merge)
            component_id = F.col("group").alias("component_id")
            is_canonical = (F.col("doc_id") == F.col("group")).alias("kept")
            return materialize(
                groups.select(
                    "doc_id", "n_shingles", component_id, is_canonical, "variant"
                )
            )

    def keep_one(self, docs: DataFrame) -> DataFrame:
        """Deduplicate ``docs`` to one row per group, keeping the smallest id.

        Rows with a null id are all retained, and columns are unchanged.
        """
        hash_col = temp_column_name()
        canonical_keys = (
            self.groups(docs)
            .where("kept")
            .select("doc_id", F.col("variant").alias(hash_col))
        )
        deduplicated = (
            docs.withColumn(hash_col, text_variant_hash())
            .join(canonical_keys, canonical_keys.columns, "semi")
            .dropDuplicates(canonical_keys.columns)
        )
        return docs.where(F.col("doc_id").isNull()).unionByName(
            deduplicated.drop(hash_col)
        )

    def _merges(
        self, docs: DataFrame, representatives: DataFrame, scratch: Folder
    ) -> list[DataFrame]:
        """Return (``id``, ``component``) mappings that, applied in order, assign each representative to its group."""
        entries = representatives.select(
            *DOCUMENT_KEY, F.explode("buckets").alias("bucket")
        )
        buckets = entries.groupBy("bucket").agg(
            F.min("doc_id").alias("arena"), F.count("*").alias("members")
        )
        buckets = buckets.where(F.col("members") > 1).drop("members")
        entries = materialize(join_group_values(entries, buckets, ["bucket"]), scratch)

        candidates = materialize(entries.select(*DOCUMENT_KEY).distinct(), scratch)
        texts = select_docs_with_id(docs).join(
            broadcast_if_small(candidates, candidates.count()),
            list(DOCUMENT_KEY),
            "semi",
        )
        shingle_sets = materialize(
            map_texts(texts, self._sets, "doc_id long, weight long, shingles binary"),
            scratch,
        )

        members = entries.select("arena", "doc_id").distinct()
        members = members.withColumns(
            {"group": F.col("doc_id"), "guest": F.col("doc_id") == F.col("arena")}
        )
        tiled = materialize(self._tiled(members, shingle_sets), scratch)
        first_merge = connected_components(self._links(tiled, shingle_sets))

        split_blocks = tiled.where(F.col("tiles") > 2).select("arena")
        if split_blocks.isEmpty():
            return [first_merge]
        unresolved = join_group_values(
            entries, split_blocks.distinct(), ["arena"]
        ).withColumn("group", F.col("doc_id"))
        unresolved = _apply_group_merges(
            unresolved.select("bucket", "doc_id", "group"), first_merge
        )
        members = materialize(_assign_buckets_to_largest_groups(unresolved), scratch)
        tiled = materialize(self._tiled(members, shingle_sets), scratch)
        skewed = tiled.where("guest_tiles > 1").select(*members.columns)
        if not skewed.isEmpty():
            tiled = tiled.where("guest_tiles = 1").unionByName(
                self._tiled(self._thinned(skewed, shingle_sets, scratch), shingle_sets)
            )
        return [first_merge, connected_components(self._links(tiled, shingle_sets))]

    def _thinned(
        self, members: DataFrame, shingle_sets: DataFrame, scratch: Folder
    ) -> DataFrame:
        """Prune each candidate block to the comparisons that can still produce a match.

        The number of shingles a set shares with all other groups is an upper bound on its overlap with any one set
        in them, so members whose bound is below the threshold are dropped. The smaller set of a matching pair must
        meet a stricter bound (the ``leads`` column), so every match includes a member that meets it. Those members
        replace the probe documents in blocks where there are fewer of them.
        """
        shared_count = F.col("shared")
        set_size = F.col("size")
        meets_strict_bound = (
            100 + self.percent
        ) * shared_count >= 2 * self.percent * set_size
        eligible = _count_cross_group_shingles(
            shingle_sets.join(members.select("doc_id", "group").distinct(), "doc_id")
        )
        eligible = eligible.where(100 * shared_count >= self.percent * set_size).select(
            "doc_id", meets_strict_bound.alias("leads")
        )
        remaining = materialize(members.join(eligible, "doc_id"), scratch)
        block_counts = remaining.groupBy("arena").agg(
            F.count_if("leads").alias("leaders"), F.count_if("guest").alias("guests")
        )
        remaining = join_group_values(
            remaining, block_counts.where("leaders > 0 AND guests > 0"), ["arena"]
        )
        remaining = remaining.withColumn(
            "guest", F.expr("if(leaders < guests, leads, guest)")
        )
        return materialize(remaining.select(*members.columns), scratch)

    def _tiled(self, members: DataFrame, shingle_sets: DataFrame) -> DataFrame:
        """Hash-partition each candidate block into ``tiles``, of which the first ``guest_tiles`` hold the probes.

        Probe tiles must be compared with all other tiles. To spread a skewed block across the cluster, tiles may be
        smaller than the memory limit requires: probes are split into up to sqrt(shuffle partitions) tiles, and the
        other members into tiles of the same size.
        """

        def count_tiles(condition: Column, tiles_for_parallelism: Column) -> Column:
            tiles_for_memory = F.ceil(
                F.sum(F.when(condition, F.col("weight"))) / self.tile_shingles
            )
            return F.least(
                F.greatest(tiles_for_memory, F.ceil(tiles_for_parallelism)),
                F.count_if(condition),
            )

        is_probe = F.col("guest")
        probe_tiles = F.col("guest_tiles")
        doc_hash = F.xxhash64("doc_id")
        sqrt_partitions = math.isqrt(
            int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        )
        docs_per_tile = F.greatest(
            F.count_if(is_probe) / sqrt_partitions, F.lit(_SMALL_TILE_DOCUMENTS)
        )
        n_probe_tiles, n_other_tiles = (
            count_tiles(condition, F.count_if(condition) / docs_per_tile)
            for condition in (is_probe, ~is_probe)
        )
        tile_counts = members.join(
            shingle_sets.select("doc_id", "weight"), "doc_id"
        ).groupBy("arena")
        tile_counts = tile_counts.agg(
            n_probe_tiles.alias("guest_tiles"),
            (n_probe_tiles + n_other_tiles).alias("tiles"),
        )
        other_tile = probe_tiles + F.pmod(doc_hash, F.col("tiles") - probe_tiles)
        tile = F.when(is_probe, F.pmod(doc_hash, probe_tiles)).otherwise(other_tile)
        return join_group_values(members, tile_counts, ["arena"]).withColumn(
            "tile", tile
        )

    def _links(self, tiled: DataFrame, shingle_sets: DataFrame) -> DataFrame:
        """Return the verified edges (``a``, ``b``) between groups.

        Each probe tile is compared with every other tile in its block, or with itself if it is the only tile.
        """
        n_partner_tiles = F.when(F.col("guest"), F.col("tiles")).otherwise(
            F.col("guest_tiles")
        )
        tile_pairs = (
            tiled.join(shingle_sets, "doc_id")
            .withColumn("partner", F.explode(F.sequence(F.lit(0), n_partner_tiles - 1)))
            .where((F.col("partner") != F.col("tile")) | (F.col("tiles") == 1))
            .withColumns(
                {
                    "low": F.least("tile", "partner"),
                    "high": F.greatest("tile", "partner"),
                }
            )
            .select("arena", "low", "high", "group", "shingles")
        )
        return map_groups(
            tile_pairs, ["arena", "low", "high"], self._verify, "a long, b long"
        ).distinct()

    def _sketch(self, batch: pa.RecordBatch) -> Columns:
        shingles, offsets = build_shingle_sets(batch["text"], self.shingle_words)
        buckets = compute_band_keys(
            compute_signatures(shingles, offsets, self.bands * self.band_slots),
            self.bands,
        )
        digests = np.column_stack(
            [segment_sums(shingles, offsets), segment_sums(mix64(shingles), offsets)]
        )
        row_offsets = np.arange(len(batch) + 1)
        return {
            "doc_id": batch["doc_id"],
            "variant": batch["variant"],
            "n_shingles": np.diff(offsets),
            "digest": to_binary(digests.ravel(), row_offsets * 2),
            "buckets": to_list_array(buckets.ravel(), row_offsets * self.bands),
        }

    def _sets(self, batch: pa.RecordBatch) -> Columns:
        shingles, offsets = build_shingle_sets(batch["text"], self.shingle_words)
        weights = np.maximum(np.diff(offsets), _MIN_WEIGHT)
        return {
            "doc_id": batch["doc_id"],
            "weight": weights,
            "shingles": to_binary(shingles, offsets),
        }

    def _verify(self, tile_pair: pa.RecordBatch) -> Columns:
        edges = find_spanning_edges(
            *from_binary(tile_pair["shingles"], np.uint64),
            tile_pair["group"].to_numpy(),
            self.percent
        )
        return {"a": [a for a, _ in edges], "b": [b for _, b in edges]}


def _apply_group_merges(df: DataFrame, components: DataFrame) -> DataFrame:
    merged = df.join(components.withColumnRenamed("id", "group"), "group", "left")
    return merged.withColumn("group", F.coalesce("component", "group")).drop(
        "component"
    )


def _count_cross_group_shingles(shingle_sets: DataFrame) -> DataFrame:
    """Return each set's ``size`` and its count of shingles ``shared`` with another ``group``, omitting zero counts."""

    def explode_shingles(batch: pa.RecordBatch) -> Columns:
        shingles, offsets = from_binary(batch["text"], np.int64)
        sizes = np.diff(offsets)
        row_indices = parent_indices(sizes)
        id_columns = {
            name: batch[name].take(row_indices) for name in ("doc_id", "group")
        }
        return id_columns | {"size": sizes[row_indices], "shingle": shingles}

    packed = shingle_sets.select("doc_id", "group", F.col("shingles").alias("text"))
    occurrences = map_texts(
        packed, explode_shingles, "doc_id long, group long, size long, shingle long"
    )
    shared_shingles = (
        occurrences.groupBy("shingle")
        .agg((F.min("group") < F.max("group")).alias("is_shared"))
        .where("is_shared")
    )
    return (
        join_group_values(occurrences, shared_shingles, ["shingle"])
        .groupBy("doc_id", "size")
        .agg(F.count("*").alias("shared"))
    )


def _assign_buckets_to_largest_groups(entries: DataFrame) -> DataFrame:
    """Assign each multi-group bucket to a block keyed by its largest group, marking other groups' members as probes."""
    largest_group = F.max_by("group", F.struct("count", "group")).alias("arena")
    buckets = (
        entries.groupBy("bucket", "group")
        .count()
        .groupBy("bucket")
        .agg(largest_group, F.count("*").alias("groups"))
    )
    members = join_group_values(entries, buckets.where(F.col("groups") > 1), ["bucket"])
    return members.select(
        "arena", "doc_id", "group", (F.col("group") != F.col("arena")).alias("guest")
    ).distinct()
