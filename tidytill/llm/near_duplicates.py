"""Near-duplicate detection using SuperMinHash signatures, LSH banding, exact verification and union-find.

1. A single pass computes each text's shingle set fingerprint and LSH band keys. Documents with identical
   shingle sets are collapsed to one representative for the remaining steps.
2. Documents that share a band key, directly or transitively, form a candidate cluster (the `neighbourhood`
   column). Only their texts are read again, and candidate pairs are never materialized as rows.
3. Each cluster is partitioned into blocks of bounded size, and its most central document (the hub) is
   replicated to every block. A task compares the full shingle sets within one block. This resolves
   single-block clusters, and clusters of any size whose members are all similar to the hub.
4. In the remaining clusters, documents with too many unique shingles to match any other are pruned, which
   removes candidates that only share boilerplate.
5. Boilerplate can also merge many separate groups into one cluster. Such clusters are split by prefix
   filtering on the rarest shingles, which never separates a similar pair, and step 3 is repeated.
6. Unresolved clusters are compared across blocks, skipping pairs that are already in the hub's component.
   This is the only step that can scale superlinearly with the input.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidytill.llm.rows import (
    join_by_id,
    deduplicate_by_id,
    semi_join_ids,
    anti_join_ids,
)
from tidytill.llm.superminhash import band_keys, choose_bands, shingle_sets
from tidytill.llm.tasks import apply_text_udf, utf8
from tidytill.llm.union_find import LINKS_SCHEMA, find_roots, star_links, union
from tidytill.llm.words import lengths_to_offsets, expand_ranges
from tidytill.operators.joins import lookup_join, salted_join
from tidytill.sources.tables import checkpoint, checkpoint_with_size, stage

# Cross-block comparison shuffles each text once per unresolved block. Above this limit, splitting is cheaper.
_MAX_UNRESOLVED_BLOCKS = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and sizing parameters for near-duplicate detection.

    Two documents match if the Jaccard similarity of their `shingle_words`-word shingle sets is at least
    `similarity`. `miss_rate` bounds the LSH false negative rate at that threshold; more similar pairs are missed
    far less often. A block holds about `block_documents` texts or `block_bytes` bytes, whichever is reached first.
    """

    similarity: float = 0.8
    shingle_words: int = 5
    signature_size: int = 192
    miss_rate: float = 1e-6
    block_documents: int = 1_000
    block_bytes: int = 4 * 2**20

    def reached(self, overlap, total):
        """Check whether `overlap / total` meets the threshold, using integer arithmetic. Accepts arrays or columns."""
        threshold = Fraction(self.similarity).limit_denominator(1_000_000)
        return overlap * threshold.denominator >= total * threshold.numerator


def verified_roots(
    sets: Sequence[np.ndarray],
    sides: np.ndarray,
    known: np.ndarray,
    rule: SimilarityConfig,
) -> np.ndarray:
    """Return union-find roots for non-empty shingle sets, comparing pairs from different sides by exact Jaccard.

    Sets with the same `known` label start in the same component. A pair is skipped if it is already connected,
    or if its members share too few shingles with all other sets combined to meet the threshold.
    """
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    _, shingles, doc_freqs = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = doc_freqs[shingles] > 1
    shingles = shingles[is_shared]
    offsets = lengths_to_offsets(is_shared)[lengths_to_offsets(sizes)]
    n_shared = np.diff(offsets)
    _, first_with_label, labels = np.unique(
        known, return_index=True, return_inverse=True
    )
    roots = first_with_label[labels]
    candidates = np.flatnonzero(rule.reached(n_shared, sizes))
    last_seen_in = np.full(len(doc_freqs), -1)
    for position, current in enumerate(candidates):
        others = candidates[:position]
        max_overlap = np.minimum(n_shared[current], n_shared[others])
        needs_check = (roots[others] != roots[current]) & (
            sides[others] != sides[current]
        )
        others = others[
            needs_check
            & rule.reached(max_overlap, sizes[current] + sizes[others] - max_overlap)
        ]
        if len(others):
            last_seen_in[shingles[offsets[current] : offsets[current + 1]]] = current
            hits = (
                last_seen_in[shingles[expand_ranges(offsets[others], n_shared[others])]]
                == current
            )
            overlap = np.add.reduceat(
                hits, lengths_to_offsets(n_shared[others])[:-1], dtype=np.int64
            )
            matches = others[
                rule.reached(overlap, sizes[current] + sizes[others] - overlap)
            ]
            roots = union(roots, matches, np.full(len(matches), current))
    return roots


def _verify(dealt: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Return the verified edges within each (neighbourhood, tile) group, at most one per input row."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        sets = shingle_sets(tile["text"].to_pylist(), rule.shingle_words)
        roots = verified_roots(
            sets, tile["side"].to_numpy(), tile["known"].to_numpy(), rule
        )
        return star_links(tile["doc_id"].to_numpy(), roots)

    tiles = dealt.select(
        "neighbourhood", "tile", "doc_id", "side", "known", utf8("text").alias("text")
    )
    return checkpoint(
        tiles.groupBy("neighbourhood", "tile").applyInArrow(verify_tile, LINKS_SCHEMA)
    )


def _sketch(documents: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Compute each document's shingle count, fingerprint, band keys and `load` (the fraction of a block it uses)."""
    bands, rows_per_band = choose_bands(
        rule.signature_size, rule.similarity, rule.miss_rate
    )

    def sketch_batch(texts: list[bytes]) -> list[tuple]:
        sets = shingle_sets(texts, rule.shingle_words)
        return list(
            zip(
                map(len, sets),
                map(xxhash.xxh3_128_digest, sets),
                band_keys(sets, bands, rows_per_band),
            )
        )

    schema = "n_shingles long, fingerprint binary, buckets array<long>"
    load = F.greatest(
        F.octet_length("text") / rule.block_bytes, F.lit(1 / rule.block_documents)
    )
    sketches = apply_text_udf(documents.sparkSession, sketch_batch, schema, "text")
    return documents.select("doc_id", load.alias("load"), sketches.alias("it")).select(
        "doc_id", "load", "it.*"
    )


def _copies(sketches: DataFrame) -> DataFrame:
    """Return (doc_id, original) for documents whose non-empty shingle set duplicates that of a smaller id."""
    sets = sketches.filter("n_shingles > 0").select("doc_id", "fingerprint")
    originals = sets.groupBy("fingerprint").agg(
        F.min("doc_id").alias("original"), F.count("*").alias("holders")
    )
    duplicates = lookup_join(
        sets,
        checkpoint_with_size(originals.filter("holders > 1")),
        ["fingerprint"],
        "inner",
    )
    return duplicates.filter("doc_id != original").select("doc_id", "original")


def _with_root(df: DataFrame, roots: DataFrame, node: str, name: str) -> DataFrame:
    root_lookup = roots.select(F.col("node").alias(node), F.col("root").alias(name))
    return lookup_join(df, checkpoint_with_size(root_lookup), [node]).withColumn(
        name, F.coalesce(name, node)
    )


def _find_candidate_clusters(originals: DataFrame) -> DataFrame:
    """Return (doc_id, n_shingles, load, reach, neighbourhood) for LSH candidates; `reach` sums shared bucket sizes."""
    entries = originals.select("doc_id", F.explode("buckets").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("size")
    )
    collisions = salted_join(entries, buckets.filter("size > 1"), ["bucket"], "inner")
    candidates = collisions.groupBy("doc_id").agg(
        F.collect_set("first").alias("firsts"), F.sum("size").alias("reach")
    )
    candidates = checkpoint(
        candidates.join(originals.select("doc_id", "n_shingles", "load"), "doc_id")
    )
    edges = candidates.select(
        F.col("doc_id").alias("node"), F.explode("firsts").alias("root")
    )
    return _with_root(
        candidates.drop("firsts"), find_roots(edges), "doc_id", "neighbourhood"
    )


def _block(block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col(block_count_col))


def _assign_intra_block_tiles(members: DataFrame) -> DataFrame:
    """Assign each member to its block's tile, and replicate the hub to every tile."""
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    tiles = F.when(F.col("doc_id") == F.col("hub"), all_blocks).otherwise(
        F.array(_block("blocks"))
    )
    return members.withColumns(
        {"tile": F.explode(tiles), "side": F.col("doc_id"), "known": F.col("doc_id")}
    )


def _explode_shingles(members: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Return one (doc_id, n_shingles, shingle) row per distinct shingle of each member."""

    def compute_signed_sets(texts: list[bytes]) -> list[np.ndarray]:
        return [
            shingles.view(np.int64)
            for shingles in shingle_sets(texts, rule.shingle_words)
        ]

    sets = apply_text_udf(
        members.sparkSession, compute_signed_sets, "array<long>", "text"
    )
    with_sets = members.select("doc_id", "n_shingles", sets.alias("set"))
    return with_sets.select(
        "doc_id", "n_shingles", F.explode_outer("set").alias("shingle")
    )


def _find_unmatchable_ids(members: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Return the ids of members with too many unshared shingles to match any other member."""
    by_shingle = _explode_shingles(members, rule).groupBy("shingle")
    shingle_stats = by_shingle.agg(
        F.min("doc_id").alias("doc_id"),
        F.min("n_shingles").alias("size"),
        F.count("*").alias("holders"),
    )
    unshared_counts = (
        shingle_stats.filter("holders = 1").groupBy("doc_id", "size").count()
    )
    return unshared_counts.filter(
        ~rule.reached(F.col("size") - F.col("count"), F.col("size"))
    )


def _roots_by_prefix_filter(members: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Cluster members by prefix filtering and return (node, root). Similar pairs are never separated.

    With shingles globally ordered by ascending frequency, the first one that two similar sets share must leave enough
    of each set to meet the threshold (Chaudhuri, Ganti and Kaushik, 2006). Boilerplate sorts after this prefix.
    """
    postings = stage(_explode_shingles(members, rule))
    shingles = postings.groupBy("shingle").agg(
        F.min("doc_id").alias("root"), F.count("*").alias("holders")
    )
    rank = (
        F.row_number().over(Window.partitionBy("doc_id").orderBy("holders", "shingle"))
        - 1
    )
    ranked = salted_join(postings, shingles, ["shingle"], "inner").withColumn(
        "left", F.col("n_shingles") - rank
    )
    prefixes = ranked.filter(rule.reached(F.col("left"), F.col("n_shingles"))).filter(
        "doc_id != root"
    )
    return find_roots(
        checkpoint(prefixes.select(F.col("doc_id").alias("node"), "root").distinct())
    )


def _find_unresolved_members(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the members, without text, of clusters where some member's component (`known`) is not the `hub_group`.

    `loose` is the block count for members outside the hub's component, and `settled` for those inside it.
    """
    labelled = _with_root(
        _with_root(members.drop("text"), roots, "doc_id", "known"),
        roots,
        "hub",
        "hub_group",
    )
    sizes = labelled.groupBy("neighbourhood").agg(
        F.expr("ceil(sum(IF(known = hub_group, 0, load))) AS loose"),
        F.expr("ceil(sum(IF(known = hub_group, load, 0))) AS settled"),
    )
    return checkpoint(
        lookup_join(
            labelled,
            checkpoint_with_size(sizes.filter("loose > 0")),
            ["neighbourhood"],
            "inner",
        )
    )


def _assign_cross_block_tiles(unresolved: DataFrame) -> DataFrame:
    """Assign tiles so that every pair in a cluster shares one, unless both are in the hub's component.

    Unresolved (`loose`) blocks are numbered first. Each tile pairs one of them with itself or a later block.
    """
    block = F.when(
        F.expr("known = hub_group"), F.col("loose") + _block("settled")
    ).otherwise(_block("loose"))
    return (
        unresolved.withColumn("block", block)
        .withColumn(
            "other",
            F.expr("explode(sequence(0, loose - 1 + IF(block < loose, settled, 0)))"),
        )
        .withColumn(
            "tile", F.expr("greatest(block, other) * loose + least(block, other)")
        )
        .withColumn("side", F.expr("IF(block = other, doc_id, block)"))
    )


def _materialize_members(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Materialize the candidates with their text and their cluster's block count (`blocks`) and `hub`."""
    layouts = candidates.groupBy("neighbourhood").agg(
        F.expr("ceil(sum(load)) AS blocks"),
        F.expr("min_by(doc_id, struct(-reach, doc_id)) AS hub"),
    )
    return stage(
        join_by_id(
            texts,
            lookup_join(candidates, checkpoint_with_size(layouts), ["neighbourhood"]),
            "doc_id",
        )
    )


def _find_duplicate_roots(
    documents: DataFrame, originals: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Return (node, root) for originals connected to one with a smaller id, directly or transitively."""
    members = _materialize_members(documents, _find_candidate_clusters(originals))
    roots = find_roots(_verify(_assign_intra_block_tiles(members), rule))
    multi_block = members.filter("blocks > 1")
    if multi_block.isEmpty():
        return roots
    texts = multi_block.select("doc_id", "text")
    unresolved = _find_unresolved_members(
        anti_join_ids(multi_block, _find_unmatchable_ids(multi_block, rule), "doc_id"),
        roots,
    )

    is_oversized = F.col("loose") > _MAX_UNRESOLVED_BLOCKS
    oversized = unresolved.filter(is_oversized).select(
        "doc_id", "n_shingles", "load", "reach"
    )
    if not oversized.isEmpty():
        subcluster_roots = _roots_by_prefix_filter(
            semi_join_ids(multi_block, oversized, "doc_id"), rule
        )
        members = _materialize_members(
            texts, _with_root(oversized, subcluster_roots, "doc_id", "neighbourhood")
        )
        roots = find_roots(
            roots.unionByName(_verify(_assign_intra_block_tiles(members), rule))
        )
        unresolved = unresolved.filter(~is_oversized).unionByName(
            _find_unresolved_members(members.filter("blocks > 1"), roots)
        )
    if unresolved.isEmpty():
        return roots
    return find_roots(
        roots.unionByName(
            _verify(
                _assign_cross_block_tiles(join_by_id(texts, unresolved, "doc_id")), rule
            )
        )
    )


def _build_groups(documents: DataFrame, rule: SimilarityConfig) -> DataFrame:
    sketches = stage(_sketch(documents, rule))
    copies = checkpoint(_copies(sketches))
    roots = _find_duplicate_roots(
        documents,
        anti_join_ids(sketches.filter("n_shingles > 0"), copies, "doc_id"),
        rule,
    )
    duplicates = _with_root(copies, roots, "original", "root").select("doc_id", "root")
    duplicates = duplicates.unionByName(roots.withColumnRenamed("node", "doc_id"))
    grouped = sketches.select("doc_id", "n_shingles").join(duplicates, "doc_id", "left")
    return grouped.selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(root, doc_id) AS component_id",
        "root IS NULL AS kept",
    )


def near_duplicate_groups(
    documents: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near-duplicates and return (doc_id, n_shingles, component_id, kept) for each document.

    `component_id` is the smallest id in the connected component, and only that document is marked `kept`.
    Words are split on ASCII whitespace, and A-Z is lowercased. Null or blank texts have no shingles and
    match nothing. Texts are not truncated. Null and duplicate ids are handled by `deduplicate_by_id`,
    other columns are ignored, and empty input returns no rows.
    """
    return _build_groups(
        deduplicate_by_id(documents.select("doc_id", "text"), "doc_id"), rule
    )


def drop_near_duplicates(
    documents: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per group, as selected by `near_duplicate_groups`, preserving all columns."""
    documents = deduplicate_by_id(documents, "doc_id")
    return anti_join_ids(
        documents,
        _build_groups(documents.select("doc_id", "text"), rule).filter("NOT kept"),
        "doc_id",
    )
