"""Self-join documents on the Jaccard similarity of their word n-grams, using MinHash LSH.

1. Hash each band of every text's MinHash signature. Exact duplicates collapse into one node.
2. Shuffle on the band hashes to find buckets with multiple nodes. Buckets with the same leader
   (minimum node id) form a neighbourhood, so a text is shuffled once per leader rather than once
   per band.
3. Within each neighbourhood, verify the pairs that share a bucket against their full n-gram sets.
   Large neighbourhoods are split into tiles of bounded size without dropping any candidates.
4. Each tile emits one row per node with its link count and a component representative, so pairs
   are never materialised as rows. The connected components of these rows are the clusters.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.llm.blocks import (
    TokenisedTexts,
    hash_strings,
    map_texts,
    factorise_rows,
    concat_ranges,
    run_starts,
    mix64,
)
from tagtide.llm.rows import pack_passthrough, or_empty, unpack_passthrough
from tagtide.operators.frames import num_shuffle_partitions, repartition_fixed, staged
from tagtide.operators.graphs import connected_components
from tagtide.operators.joins import adaptive_join, hot_keys, salted_join

# Approximate number of n-grams per tile side. Each text counts as at least `_MIN_LOAD`.
TILE_NGRAMS = 500_000
_MIN_LOAD = 1_000
_MIN_PART_TEXTS = 100
_MATRIX_COLUMNS = 4_096
_SINGLETON = -1


@dataclass(frozen=True)
class Banding:
    """LSH parameters. Two texts are candidates if all `rows` MinHash values match in any band."""

    bands: int
    rows: int

    @classmethod
    def for_recall(
        cls, threshold: float, recall: float, max_hashes: int = 160
    ) -> Banding:
        """Return the most selective banding that achieves `recall` for pairs at `threshold`."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("the threshold must be in (0, 1] and the recall in (0, 1)")
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes can't reach a recall of {recall} at {threshold}"
        )

    def recall(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands


def near_duplicates(
    docs: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    recall: float = 0.999,
    keep: Sequence[str] = ("doc_id",),
    tile_ngrams: int = TILE_NGRAMS,
) -> DataFrame:
    """Link documents `(doc_id, text)` whose word n-gram Jaccard similarity is at least `threshold`.

    Returns `n_links`, the number of other rows each row is linked to. Transitively linked rows form
    a cluster, with its size as `class_size`, its smallest id as `class_id`, and `kept` set on the
    row with that id. There are no false positives. A pair at the threshold is found with
    probability `recall`, and more similar pairs with higher probability.

    Words are not normalised. A text with fewer than `n` words has a single n-gram containing all of
    them, so null, empty and blank texts form one cluster. Null ids sort last. Duplicate rows are
    linked to each other, and exactly one row per cluster is `kept`. Long texts are not truncated.
    """
    banding = Banding.for_recall(threshold, recall)
    texts = docs.select(
        pack_passthrough(keep).alias("own"), "doc_id", "text", _digest().alias("digest")
    )
    signatures = staged(
        map_texts(
            texts,
            or_empty("text"),
            lambda: lambda batch: _minhash_signatures(batch, n, banding),
            "size bigint, buckets array<bigint>",
            ["own", "doc_id", "digest"],
        ).withColumn("row", F.monotonically_increasing_id())
    )
    canonical_order = F.struct(
        F.isnull("doc_id"), "doc_id", F.xxhash64("digest", "own"), "row"
    )
    nodes = staged(
        signatures.groupBy("digest").agg(
            F.min("row").alias("node"),
            F.count("*").alias("copies"),
            F.min(canonical_order).alias("senior"),
            F.first("size").alias("size"),
            F.first("buckets").alias("buckets"),
        )
    )
    distinct_texts = texts.groupBy("digest").agg(
        F.first(or_empty("text")).alias("text")
    )
    tiles = _assign_tiles(_neighbourhoods(nodes, banding), distinct_texts, tile_ngrams)
    links = staged(
        repartition_fixed(tiles, "leader", "left", "right")
        .groupBy("leader", "left", "right")
        .applyInArrow(
            lambda tile: _verify_candidates(tile, n, threshold),
            "node bigint, links bigint, reaches bigint",
        )
    )
    clusters = _build_duplicate_clusters(nodes, links)
    hot_digests = hot_keys(nodes, ["digest"], "copies")
    members = salted_join(
        signatures.drop("buckets"), clusters, ["digest"], "left", hot_digests
    ).select(
        F.col("own").alias("carried"),
        F.coalesce("senior.doc_id", "doc_id").alias("class_id"),
        F.zeroifnull("n_links").alias("n_links"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        (F.coalesce("senior.row", "row") == F.col("row")).alias("kept"),
    )
    return unpack_passthrough(members, "class_id", "n_links", "class_size", "kept")


def _digest() -> Column:
    return F.unhex(F.substring(F.sha2(or_empty("text"), 256), 1, 32))


def _neighbourhoods(nodes: DataFrame, banding: Banding) -> DataFrame:
    """Return one row per node and bucket `leader`, with the node's per-band `leaders` array."""
    bucket_entries = nodes.select(
        "node", F.posexplode("buckets").alias("band", "bucket")
    )
    shared_buckets = staged(
        bucket_entries.groupBy("bucket")
        .agg(F.min("node").alias("leader"), F.count("*").alias("count"))
        .filter("count > 1")
    )
    leaders_by_band = (
        salted_join(
            bucket_entries,
            shared_buckets,
            ["bucket"],
            "inner",
            hot_keys(shared_buckets, ["bucket"]),
        )
        .groupBy("node")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("band", "leader"))).alias(
                "by_band"
            )
        )
    )
    leaders = F.transform(
        F.sequence(F.lit(0), F.lit(banding.bands - 1)),
        lambda band: F.coalesce(F.col("by_band")[band], F.lit(_SINGLETON)),
    )
    return staged(
        leaders_by_band.join(nodes, "node").select(
            "node",
            "digest",
            "copies",
            "size",
            leaders.alias("leaders"),
            F.explode(F.array_distinct(F.map_values("by_band"))).alias("leader"),
        )
    )


def _assign_tiles(members: DataFrame, texts: DataFrame, tile_ngrams: int) -> DataFrame:
    """Split neighbourhoods into parts and replicate each text to its tiles (pairs of parts)."""
    parts_for_size = F.ceil(F.sum(F.greatest("size", F.lit(_MIN_LOAD))) / tile_ngrams)
    # Aim for one tile per task: the parallelism pays off even when fewer parts would fit.
    parts_for_parallelism = F.lit(
        math.isqrt(2 * num_shuffle_partitions(members.sparkSession))
    )
    parts_for_parallelism = F.least(
        parts_for_parallelism, F.ceil(F.count("*") / _MIN_PART_TEXTS)
    )
    num_parts = F.least(F.greatest(parts_for_size, parts_for_parallelism), F.count("*"))
    part_counts = staged(
        members.groupBy("leader").agg(num_parts.alias("parts")).filter("parts > 1")
    )
    num_parts = F.coalesce("parts", F.lit(1))
    return (
        salted_join(
            members,
            part_counts,
            ["leader"],
            "left",
            hot_keys(part_counts, ["leader"], "parts"),
        )
        .join(texts, "digest")
        .withColumn("part", F.pmod(F.xxhash64("digest"), num_parts))
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_parts - 1)))
        .withColumns(
            {"left": F.least("part", "other"), "right": F.greatest("part", "other")}
        )
        .select("leader", "left", "right", "part", "node", "copies", "leaders", "text")
    )


def _build_duplicate_clusters(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return `(digest, n_links, senior, class_size)` for texts with an exact or near duplicate."""
    edges = links.select(F.col("node").alias("a"), F.col("reaches").alias("b"))
    linked_nodes = (
        links.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(connected_components(edges, adaptive_join), "node")
    )
    members = staged(
        nodes.join(linked_nodes, "node", "left")
        .withColumn("n_links", F.zeroifnull("links") + F.col("copies") - 1)
        .filter("n_links > 0")
        .select(
            "digest",
            "copies",
            "senior",
            "n_links",
            F.coalesce("label", "node").alias("label"),
        )
    )
    cluster_stats = members.groupBy("label").agg(
        F.min("senior").alias("senior"), F.sum("copies").alias("class_size")
    )
    link_counts = members.select("label", "digest", "n_links")
    return staged(
        adaptive_join(link_counts, staged(cluster_stats), ["label"], "inner").drop(
            "label"
        )
    )


def _ngram_layout(
    words: TokenisedTexts, n: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return word codes (short texts padded to `n`), n-gram offsets and n-gram counts per text."""
    word_counts = words.counts()
    padded_lengths = np.maximum(word_counts, n)
    offsets = np.cumsum(padded_lengths) - padded_lengths
    codes = np.full(padded_lengths.sum(), len(words.dictionary), np.int32)
    codes[concat_ranges(offsets, word_counts)] = words.codes
    ngram_counts = padded_lengths - n + 1
    return codes, concat_ranges(offsets, ngram_counts), ngram_counts


def _minhash_signatures(
    texts: pa.Array, n: int, banding: Banding
) -> tuple[np.ndarray, pa.Array]:
    """Return each text's n-gram count (including duplicates) and its band hashes."""
    words = TokenisedTexts.of_texts(texts)
    codes, starts, ngram_counts = _ngram_layout(words, n)
    word_hashes = np.append(hash_strings(words.dictionary), np.uint64(0))[codes]
    ngrams = np.zeros(len(codes) - n + 1, np.uint64)
    for offset in range(n):
        ngrams = (
            ngrams * np.uint64(0x9E3779B97F4A7C15)
            + word_hashes[offset : offset + len(ngrams)]
        )
    ngrams = mix64(ngrams[starts]).astype(np.uint32)

    text_offsets = np.cumsum(ngram_counts) - ngram_counts
    seeds = mix64(np.arange(1, banding.bands * banding.rows + 1, dtype=np.uint64))
    permuted = np.empty_like(ngrams)
    minhashes = np.stack(
        [
            np.minimum.reduceat(np.multiply(ngrams, factor, out=permuted), text_offsets)
            for factor in seeds.astype(np.uint32) | 1
        ]
    )
    buckets = seeds[: banding.bands, None]
    for row in minhashes.reshape(banding.rows, banding.bands, -1):
        buckets = mix64(buckets + row)
    offsets = np.arange(len(texts) + 1, dtype=np.int32) * banding.bands
    return ngram_counts, pa.ListArray.from_arrays(
        offsets, buckets.T.ravel().view(np.int64)
    )


def _verify_candidates(tile: pa.Table, n: int, threshold: float) -> pa.Table:
    """Verify a tile's candidate pairs by exact Jaccard similarity and count each node's links."""
    nodes, parts, copies = (
        tile[name].to_numpy() for name in ("node", "part", "copies")
    )
    leaders = (
        tile["leaders"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    )
    adjacency = _owned_pairs_mask(tile["leader"][0].as_py(), leaders)
    if tile["left"][0] != tile["right"][0]:
        adjacency &= parts[:, None] != parts
    if adjacency.any():
        overlap, sizes = _count_shared_ngrams(tile["text"].combine_chunks(), n)
        cutoff = Fraction(threshold).limit_denominator(1_000_000)
        adjacency &= (
            overlap * cutoff.denominator
            >= (sizes[:, None] + sizes - overlap) * cutoff.numerator
        )
    has_links = adjacency.any(axis=1)
    representatives = nodes[_component_representatives(adjacency, np.argsort(nodes))]
    return pa.table(
        {"node": nodes, "links": adjacency @ copies, "reaches": representatives}
    ).filter(has_links)


def _owned_pairs_mask(leader: int, leaders: np.ndarray) -> np.ndarray:
    """Flag pairs whose first shared bucket has this `leader`, so each is verified only once."""
    seen = np.eye(len(leaders), dtype=bool)
    owned = np.zeros_like(seen)
    for band_leaders in leaders.T:
        same_bucket = (band_leaders[:, None] == band_leaders) & (
            band_leaders != _SINGLETON
        )
        owned |= same_bucket & ~seen & (band_leaders == leader)
        seen |= same_bucket
        if seen.all():
            break
    return owned


def _count_shared_ngrams(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return exact n-gram intersection sizes (valid off the diagonal) and each text's set size."""
    codes, starts, ngram_counts = _ngram_layout(TokenisedTexts.of_texts(texts), n)
    ngrams = factorise_rows(*(codes[starts + offset] for offset in range(n))).astype(
        np.int64
    )
    postings = np.sort(
        ngrams * len(texts) + np.repeat(np.arange(len(texts)), ngram_counts)
    )
    ngrams, text_ids = np.divmod(postings[run_starts(postings)], len(texts))
    sizes = np.bincount(text_ids)

    is_shared = np.bincount(ngrams) > 1
    shared_mask = is_shared[ngrams]
    columns = (np.cumsum(is_shared) - 1)[ngrams[shared_mask]]
    text_ids = text_ids[shared_mask]
    overlap = np.zeros((len(texts), len(texts)), np.int64)
    for first_col in range(0, is_shared.sum(), _MATRIX_COLUMNS):
        start, end = np.searchsorted(columns, [first_col, first_col + _MATRIX_COLUMNS])
        incidence = np.zeros((len(texts), columns[end - 1] - first_col + 1), np.float32)
        incidence[text_ids[start:end], columns[start:end] - first_col] = 1
        overlap += (incidence @ incidence.T).astype(np.int64)
    return overlap, sizes


def _component_representatives(adjacency: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Map each row of an adjacency matrix to the first row of its component, by `order`."""
    representatives = np.full(len(adjacency), -1)
    for root in order:
        frontier = np.array([root] if representatives[root] < 0 else [], int)
        while len(frontier):
            representatives[frontier] = root
            frontier = np.flatnonzero(
                adjacency[frontier].any(axis=0) & (representatives < 0)
            )
    return representatives
