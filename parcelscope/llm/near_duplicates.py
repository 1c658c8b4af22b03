"""Near-duplicate detection using MinHash LSH, exact verification and connected components.

1. Compute a signature for each text, and collapse documents with identical shingle sets to the one
   with the smallest ID.
2. Use each band of a signature as a bucket key. In buckets that fit in one block, filter candidates
   by signature, then verify the rest on their full shingle sets. Each task emits at most one edge
   per document rather than all matching pairs.
3. Merge oversized buckets that have the same central document (their hub) into a bucket group.
   Split each group into blocks, and compare each block in the same way, with the hub included.
4. Compute connected components from the edges with the large-star/small-star algorithm.
5. Find the remaining edges in the bucket groups. Losslessly prune documents that share too few
   shingles with other components, then compare the blocks of the rest pairwise, skipping
   comparisons within the group's largest component.

No candidate is dropped, however large a bucket is, yet the two common causes of bucket skew (many
copies of one text, and boilerplate shared by many texts) take only linear work. The work is still
quadratic, in tasks of bounded size, for a group of texts whose pairwise similarities are all just
below the threshold.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.arrays import RaggedArray, concat_ranges
from parcelscope.llm.minhash import SKETCH_TYPE, MinHash
from parcelscope.llm.selection import filter_by_ids, exclude_by_ids
from parcelscope.llm.stars import connected_components
from parcelscope.llm.tasks import (
    sanitize_text,
    iter_slice_bounds,
    map_groups,
    map_texts,
    iter_text_slices,
)
from parcelscope.operators.joins import lookup
from parcelscope.workspace import Materializer, materialize, scratch

# A document occupies one slot in a block per this many shingles.
_SHINGLES_PER_SLOT = 2000
_PAIR_BATCH_SIZE = 1 << 14
# `group` is either a bucket, whose only tile has this ID, or a bucket group, with tile IDs from 0.
_WHOLE_BUCKET = -1
_TILE_KEY = ("group", "tile")
_ASSIGNMENT_COLUMNS = (*_TILE_KEY, "doc_id", "component")


def near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_places: int = 256
) -> DataFrame:
    """Cluster documents (`doc_id`, `text`) that are direct or transitive near-duplicates.

    Returns one row per ID with `n_shingles`, `component_id` (the smallest ID in the cluster) and
    `kept` (whether the document has that ID). A text that is null or has no words matches nothing.
    Rows with a null ID are dropped. Rows that share an ID are counted in `n_rows` and represented
    by the text with the largest shingle set, whose `xxhash64` is `text_hash`. Empty input returns
    no rows.

    Args:
        block_places: Block capacity in slots, where a short document takes one slot. Does not
            affect the result.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    texts = texts.filter(F.isnotnull("doc_id")).withColumn(
        "text_hash", F.xxhash64("text")
    )
    with scratch(docs.sparkSession) as persist:
        sketches = persist(_compute_sketches(texts, minhash))
        non_empty = sketches.filter("n_shingles > 0")
        exact_duplicates = persist(_link_identical_sets(non_empty))
        unique = exclude_by_ids(non_empty, exact_duplicates)
        members = persist(_bucket_members(unique, block_places, persist))

        member_ids = persist(members.select("doc_id").distinct())
        details = filter_by_ids(texts, member_ids).join(
            filter_by_ids(unique, member_ids), ["doc_id", "text_hash"]
        )
        finder = _EdgeFinder(
            minhash, block_places, persist(details.dropDuplicates(["doc_id"])), persist
        )
        edges = exact_duplicates.union(
            finder.within_buckets(members.filter("blocks = 1"))
        )
        if (oversized := members.filter("blocks > 1")).count():
            bucket_groups = persist(_group_oversized_buckets(oversized, persist))
            initial_components = connected_components(
                edges.union(finder.within_blocks(bucket_groups)), persist
            )
            edges = initial_components.union(
                finder.across_blocks(bucket_groups, initial_components)
            )

        clustered = _with_component(sketches, connected_components(edges, persist))
        return materialize(
            clustered.select(
                "doc_id",
                "n_shingles",
                F.col("component").alias("component_id"),
                (F.col("component") == F.col("doc_id")).alias("kept"),
                "n_rows",
                "text_hash",
            )
        )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Deduplicate to one row per cluster, keeping the smallest ID and preserving all columns.

    Rows with a null ID and documents without words are always retained.
    """
    clusters = near_duplicates(docs, minhash)
    unique_docs = exclude_by_ids(docs, clusters.filter("NOT kept OR n_rows > 1"))
    repeated_ids = clusters.filter("kept AND n_rows > 1")
    if not repeated_ids.count():
        return unique_docs
    same_text = F.xxhash64(sanitize_text(docs["text"])) == repeated_ids["text_hash"]
    matched = docs.join(
        repeated_ids,
        (docs["doc_id"] == repeated_ids["doc_id"]) & same_text,
        "left_semi",
    )
    return unique_docs.union(matched.dropDuplicates(["doc_id"]))


def _compute_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    sketch = map_texts(minhash.sketches, "text", SKETCH_TYPE)
    sketches = texts.select("doc_id", "text_hash", sketch.alias("sketch"))
    largest = F.max(F.struct("sketch.*", "text_hash")).alias("largest")
    by_id = sketches.groupBy("doc_id").agg(F.count("*").alias("n_rows"), largest)
    return by_id.select("doc_id", "n_rows", "largest.*")


def _link_identical_sets(sketches: DataFrame) -> DataFrame:
    """Return an edge from each duplicate to `first`, the smallest ID with the same shingle set."""
    duplicate_sets = sketches.groupBy("digest").agg(F.min("doc_id"), F.count("*"))
    duplicate_sets = duplicate_sets.toDF("digest", "first", "n").filter("n > 1")
    joined = lookup(sketches, duplicate_sets, ["digest"], spread_by="doc_id")
    return joined.select("doc_id", "first").filter("doc_id != first")


def _bucket_members(
    sketches: DataFrame, block_places: int, persist: Materializer
) -> DataFrame:
    """Return the members of each multi-document bucket, with the number of `blocks` it needs."""
    slots = _places(block_places).alias("places")
    bands = sketches.select("doc_id", slots, F.explode("signature").alias("bucket"))
    n_blocks = F.ceil(F.sum("places") / block_places).alias("blocks")
    shared_buckets = (
        bands.groupBy("bucket")
        .agg(F.count("*").alias("n"), n_blocks)
        .filter("n > 1")
        .drop("n")
    )
    return lookup(bands, persist(shared_buckets), ["bucket"], spread_by="doc_id")


def _group_oversized_buckets(oversized: DataFrame, persist: Materializer) -> DataFrame:
    """Merge oversized buckets by hub and return their members, with the hub's ID as `group`.

    A bucket's hub is its member with the highest `reach`: the total number of blocks in that
    document's oversized buckets. Variants of a text overflow a bucket in every band. The original
    appears in the most of those buckets, so it is the hub of all of them, and the variants are
    compared once instead of once per band.
    """
    scores = oversized.groupBy("doc_id").agg(F.sum("blocks"), F.collect_list("bucket"))
    scores = scores.toDF("group", "reach", "buckets").withColumn(
        "bucket", F.explode("buckets")
    )
    hubs = persist(
        scores.groupBy("bucket").agg(F.max(F.struct("reach", "group")).alias("hub"))
    )
    joined = lookup(oversized, hubs, ["bucket"], spread_by="doc_id")
    return joined.select("hub.*", "doc_id", "places").distinct()


def _places(block_places: int) -> Column:
    """Return the number of slots a document occupies, capped so that any two fit in a block."""
    required_slots = F.ceil(F.col("n_shingles") / _SHINGLES_PER_SLOT)
    return F.least(required_slots, F.lit(max(block_places // 2, 1)))


def _block_id(n_blocks: Column | str) -> Column:
    return F.pmod(F.xxhash64("group", "doc_id"), n_blocks)


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.toDF("doc_id", "component"), "doc_id", "left")
    return joined.withColumn("component", F.coalesce("component", "doc_id"))


@dataclass(frozen=True)
class _EdgeFinder:
    """Finds near-duplicate edges by assigning documents to tiles, each compared in a single task.

    Attributes:
        details: Shingle count, signature and text of every document that shares a bucket.
    """

    minhash: MinHash
    block_places: int
    details: DataFrame
    keep: Materializer

    def within_buckets(self, members: DataFrame) -> DataFrame:
        """Find all edges within buckets that fit in one block."""
        assignments = members.withColumnRenamed("bucket", "group")
        return self._first_links(
            assignments.withColumn("tile", F.lit(_WHOLE_BUCKET).cast("long"))
        )

    def within_blocks(self, bucket_groups: DataFrame) -> DataFrame:
        """Find edges after assigning each document to one block of its largest bucket group.

        Variants are often similar to the original but not to each other, so the hub is replicated
        to every block.
        """
        largest_group = F.max_by("group", F.struct("reach", "group")).alias("group")
        members = self.keep(
            bucket_groups.groupBy("doc_id", "places").agg(largest_group)
        )
        sizes = members.groupBy("group").agg(
            self._blocks(F.sum("places")).alias("blocks")
        )
        assignments = lookup(members, sizes, ["group"], spread_by="doc_id")
        assignments = assignments.select(
            "group", "doc_id", _block_id("blocks").alias("tile")
        )
        hubs = sizes.select(
            "group", "group", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        )
        return self._first_links(assignments.union(hubs))

    def across_blocks(
        self, bucket_groups: DataFrame, components: DataFrame
    ) -> DataFrame:
        """Find all edges between different components within each bucket group."""
        candidates = self.details.join(
            bucket_groups.select("doc_id").distinct(), "doc_id", "left_semi"
        )
        eligible = self._sharing_enough(
            self.keep(_with_component(candidates, components))
        )
        members = self.keep(
            bucket_groups.join(
                eligible.select("doc_id", "component", "shared"), "doc_id"
            )
        )

        sizes = members.groupBy("group", "component").agg(
            F.sum("places").alias("places")
        )
        layout = sizes.groupBy("group").agg(
            F.max_by("component", F.struct("places", "component")).alias("main"),
            self._blocks(F.max("places")).alias("main_blocks"),
            self._blocks(F.sum("places") - F.max("places")).alias("stray_blocks"),
        )
        members = lookup(
            members, layout.filter("stray_blocks > 0"), ["group"], spread_by="doc_id"
        )
        # Blocks outside the main (largest) component are numbered first and paired with every
        # block. Main-component blocks are never paired with each other.
        n_non_main = F.col("stray_blocks")
        is_main = F.col("component") == F.col("main")
        block_id = F.when(is_main, n_non_main + _block_id("main_blocks")).otherwise(
            _block_id(n_non_main)
        )
        n_partners = n_non_main + F.when(is_main, 0).otherwise(F.col("main_blocks"))
        assignments = members.withColumn(
            "partner", F.explode(F.sequence(F.lit(0), n_partners - 1))
        )
        tile = F.greatest(block_id, "partner") * n_non_main + F.least(
            block_id, "partner"
        )
        return self._links(assignments.withColumn("tile", tile))

    def _blocks(self, slots: Column) -> Column:
        return F.ceil(slots / self.block_places)

    def _sharing_enough(self, candidates: DataFrame) -> DataFrame:
        """Prune documents whose component has too few shingles `shared` with other components."""
        shingles = map_texts(
            partial(_shingle_lists, self.minhash), "text", "array<long>"
        )
        postings = candidates.select(
            "component", F.explode(shingles).alias("shingle")
        ).distinct()
        shingle_counts = postings.groupBy("shingle").agg(
            F.min("component").alias("component"), F.count("*")
        )
        exclusive = shingle_counts.toDF("shingle", "component", "holders").filter(
            "holders = 1"
        )
        deltas = postings.select("component", F.lit(1).alias("n"))
        deltas = deltas.union(exclusive.select("component", F.lit(-1)))
        shared_counts = self.keep(
            deltas.groupBy("component").agg(F.sum("n").alias("shared"))
        )
        joined = lookup(candidates, shared_counts, ["component"], spread_by="doc_id")
        return joined.filter(
            100 * F.col("shared") >= self.minhash.threshold_pct * F.col("n_shingles")
        )

    def _first_links(self, seats: DataFrame) -> DataFrame:
        defaults = {"component": F.col("doc_id"), "shared": F.lit(None).cast("long")}
        return self._links(seats.withColumns(defaults))

    def _links(self, seats: DataFrame) -> DataFrame:
        """Filter tile assignments by signature, then join texts to verify only those that remain."""
        signatures = self.details.select("doc_id", "n_shingles", "signature")
        seats = seats.select(*_ASSIGNMENT_COLUMNS, "shared").join(signatures, "doc_id")
        seats = seats.withColumn("shared", F.least("shared", "n_shingles"))
        schema = ", ".join(f"{name} long" for name in _ASSIGNMENT_COLUMNS)
        seats = map_groups(
            seats, _TILE_KEY, partial(_filter_by_signature, self.minhash), schema
        )
        seats = seats.join(self.details.select("doc_id", "text"), "doc_id")
        return map_groups(
            seats,
            _TILE_KEY,
            partial(_verify_exact_similarity, self.minhash),
            "a long, b long",
        )


def _shingle_lists(minhash: MinHash, texts: pa.Array) -> pa.Array:
    return minhash.shingle_sets(texts).to_lists()


def _filter_by_signature(
    minhash: MinHash, seats: pa.RecordBatch, tiles: np.ndarray
) -> pa.RecordBatch:
    """Keep the assignments that have a likely match from another component in the same tile.

    Two documents may share many buckets. Outside bucket groups, the pair counts as a candidate only
    in the first bucket they share.
    """
    groups, tile_ids, components, sizes, shared = (
        seats[name].to_numpy()
        for name in (*_TILE_KEY, "component", "n_shingles", "shared")
    )
    band_keys = RaggedArray.of_lists(seats["signature"]).values.reshape(len(seats), -1)
    min_hashes = minhash.minima_bytes(band_keys)
    required_matches = minhash.required_agreements
    rows = np.arange(len(seats))
    pair_counts = np.repeat(tiles[1:], np.diff(tiles)) - rows - 1
    has_match = np.zeros(len(seats), bool)
    for start, stop in iter_slice_bounds(pair_counts, _PAIR_BATCH_SIZE):
        a = np.repeat(rows[start:stop], pair_counts[start:stop])
        b = concat_ranges(rows[start:stop] + 1, pair_counts[start:stop])
        needs_check = (components[a] != components[b]) & ~(has_match[a] & has_match[b])
        a, b = a[needs_check], b[needs_check]
        is_feasible = minhash.reaches(
            np.minimum(shared[a], shared[b]), sizes[a], sizes[b]
        )
        a, b = a[is_feasible], b[is_feasible]
        first_shared_bucket = band_keys[
            a, (band_keys[a] == band_keys[b]).argmax(axis=1)
        ]
        belongs_to_tile = (tile_ids[a] != _WHOLE_BUCKET) | (
            first_shared_bucket == groups[a]
        )
        a, b = a[belongs_to_tile], b[belongs_to_tile]
        is_similar = (
            np.count_nonzero(min_hashes[a] == min_hashes[b], axis=1) >= required_matches
        )
        has_match[a[is_similar]] = has_match[b[is_similar]] = True
    return seats.select(_ASSIGNMENT_COLUMNS).filter(has_match)


def _verify_exact_similarity(
    minhash: MinHash, seats: pa.RecordBatch, tiles: np.ndarray
) -> pa.RecordBatch:
    """Link each component to the smallest one reachable in its tile by exact Jaccard matches."""
    shingles = pa.concat_arrays(
        [_shingle_lists(minhash, chunk) for chunk in iter_text_slices(seats["text"])]
    )
    sets = RaggedArray.of_lists(shingles)
    components = seats["component"].to_numpy()
    min_labels = components.copy()
    for start, stop in pairwise(tiles):
        adjacency = minhash.links(sets.between(start, stop))
        labels = min_labels[start:stop]
        while np.any(
            (neighbor_min := np.where(adjacency, labels, labels[:, None]).min(axis=1))
            < labels
        ):
            np.minimum(labels, neighbor_min, out=labels)
    changed = min_labels != components
    return pa.record_batch({"a": components[changed], "b": min_labels[changed]})
