"""Cluster near-duplicate documents with an exact Jaccard similarity self-join on word shingles.

Similarity is verified with signature trees. The preceding steps co-locate every candidate pair in a tile of bounded
size, without enumerating the pairs:

1. Prune documents with too many unique shingles to be similar to any other. This eliminates most documents.
2. Deduplicate identical shingle sets, keeping a copy count. Sets of equal size that differ only in unique shingles,
   such as pages generated from the same template, are collapsed to one representative.
3. Apply prefix filtering (Xiao et al., WWW 2008): two similar sets must share one of their rarest shingles. Each set
   is indexed in one block with its near duplicates (as a ``resident``) and probes the blocks where a smaller set
   shares a prefix shingle (as a ``visitor``).
4. In each tile, join the tree of a block's indexed sets with the tree of one partition of its probe sets. A tile
   emits link counts and a spanning forest, so a cluster's output scales with its number of tiles rather than pairs.
"""

from __future__ import annotations

import hashlib
import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinlake import settings
from clinlake.llm.arrays import (
    counts_to_offsets,
    count_distinct,
    from_lists,
    ranges,
    to_lists,
)
from clinlake.llm.batches import select_texts_with_id, map_slices
from clinlake.llm.signature_tree import find_similar_pairs
from clinlake.llm.words import WHITESPACE_RULE, ngram_hashes, split_words
from clinlake.operators.components import connected_components
from clinlake.storage import materialize, materialize_steps

# Minimum load of a set when sizing tiles, in shingles, because a small set's bitmap is as wide as any other.
_MIN_SET_LOAD = 256
# Sets with equal values in these columns have the same overlap with every other set.
_TEMPLATE_KEY = ["size", "shared", "shared_digest"]


def jaccard_join(
    documents: DataFrame,
    shingle_size: int = 5,
    threshold: float = 0.75,
    tile_shingles: int = 200_000,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per document with ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in its connected
    component, including its own) and ``n_links`` (the number of other documents linked to it, including duplicates).

    Text is split on ASCII whitespace, and A-Z are lowercased. A text with fewer than ``shingle_size`` words forms a
    single shingle. A null text or one with no words has no shingles and no links. Rows with a null id are dropped.
    Duplicate rows count as copies and are all returned. Different texts with the same id are treated as separate
    documents, each with its own row. Other columns are ignored.

    ``tile_shingles`` is the approximate number of shingles a task holds per tile side. It does not affect the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    ratio = Fraction(threshold).limit_denominator(10_000)
    texts = select_texts_with_id(documents)

    def run_join() -> DataFrame:
        doc_sets = materialize(
            _with_shingle_sets(
                texts,
                _count_unique_shingles(texts, shingle_size, ratio),
                shingle_size,
                ratio,
            )
        )
        pruned = doc_sets.filter(F.isnull("digest"))
        candidates = doc_sets.filter(F.isnotnull("digest"))
        sets = materialize(_deduplicate_sets(candidates))
        prefixes = materialize(_rarest_shingles(sets, ratio))
        template_keys = prefixes.filter("place = shared").select(
            "set_id", *_TEMPLATE_KEY
        )
        variants = template_keys.join(
            sets.select("set_id", "first_id", "copies"), "set_id"
        )
        templates = materialize(_group_by_template(variants))
        tiles = _tiles(
            _shared_prefix_shingles(prefixes, templates), ratio, tile_shingles
        )
        links = materialize(
            _join_tiles(
                sets, tiles.join(templates.select("set_id", "copies"), "set_id"), ratio
            )
        )
        components = materialize(
            _assign_components(sets, variants, _template_links(templates, links), ratio)
        )
        clustered = candidates.join(components, "digest").select(
            "doc_id", "size", "component_id", "n_links"
        )
        singletons = pruned.select("doc_id", "size", "doc_id", F.lit(0))
        return clustered.union(singletons).withColumnRenamed("size", "n_shingles")

    return materialize_steps(documents.sparkSession, run_join)


def drop_near_duplicates(
    documents: DataFrame, shingle_size: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Return, unchanged, all rows whose id is null or is the minimum id of a ``jaccard_join`` component."""
    components = jaccard_join(documents, shingle_size, threshold)
    ids = components.groupBy("doc_id").agg(
        F.bool_or(F.col("component_id") == F.col("doc_id")).alias("is_first")
    )
    duplicates = ids.filter("NOT is_first").select("doc_id").hint("shuffle_hash")
    return documents.join(
        duplicates, documents["doc_id"] == duplicates["doc_id"], "left_anti"
    )


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array and per-text offsets."""
    words = split_words(texts, WHITESPACE_RULE)
    ngrams = ngram_hashes(words.hashes, shingle_size)
    counts = words.counts
    for short_row in np.flatnonzero((counts > 0) & (counts < shingle_size)):
        word_hashes = words.hashes[
            words.bounds[short_row] : words.bounds[short_row + 1]
        ]
        ngrams[words.bounds[short_row]] = ngram_hashes(word_hashes, len(word_hashes))[0]
    counts = np.maximum(counts - shingle_size + 1, counts > 0)
    shingles, _, offsets = count_distinct(
        ngrams.view(np.int64)[ranges(words.bounds[:-1], counts)],
        counts_to_offsets(counts),
    )
    return shingles, offsets


def _count_unique_shingles(
    texts: DataFrame, shingle_size: int, ratio: Fraction
) -> DataFrame:
    """Compute ``own``, a lower bound on the number of shingles unique to each document.

    A document cannot have a link if its fraction of unique shingles exceeds ``1 - ratio``, so only slightly more than
    that fraction of the hash range is sampled, across all documents. Documents this bound cannot prune go through the
    full join, as do documents whose id appears on several rows, since their counts cannot be separated.
    """
    bucket_cutoff = math.ceil(256 * (1 - ratio) * Fraction(4, 3))

    def sample_shingles(batch: pa.RecordBatch) -> dict:
        shingles, offsets = shingle_sets(batch["text"], shingle_size)
        sampled = np.flatnonzero((shingles >> 32) & 255 < bucket_cutoff)
        return {
            "doc_id": batch["doc_id"],
            "shingles": to_lists(shingles[sampled], np.searchsorted(sampled, offsets)),
        }

    return materialize(
        map_slices(texts, sample_shingles, "doc_id long, shingles array<long>")
        .select("doc_id", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.count("*").alias("holders"), F.min("doc_id").alias("doc_id"))
        .filter("holders = 1")
        .groupBy("doc_id")
        .agg(F.count("*").alias("own"))
        .join(
            texts.groupBy("doc_id").count().filter("count > 1").hint("shuffle_hash"),
            "doc_id",
            "anti",
        )
    )


def _with_shingle_sets(
    texts: DataFrame, unique_counts: DataFrame, shingle_size: int, ratio: Fraction
) -> DataFrame:
    """Return each document's set ``size``, plus its ``shingles`` and their ``digest`` if it could have a link."""

    def build_sets(batch: pa.RecordBatch) -> dict:
        shingles, offsets = shingle_sets(batch["text"], shingle_size)
        sizes = np.diff(offsets)
        max_overlap = sizes - batch["own"].fill_null(0).to_numpy()
        candidate_sizes = np.where(
            max_overlap * ratio.denominator >= sizes * ratio.numerator, sizes, 0
        )
        shingles = shingles[ranges(offsets[:-1], candidate_sizes)]
        offsets = counts_to_offsets(candidate_sizes)
        doc_sets = np.split(shingles, offsets[1:-1])
        digests = [
            hashlib.blake2b(hashes, digest_size=16).digest() if len(hashes) else None
            for hashes in doc_sets
        ]
        return {
            "doc_id": batch["doc_id"],
            "size": sizes,
            "digest": digests,
            "shingles": to_lists(shingles, offsets),
        }

    with_counts = texts.join(
        unique_counts.hint("shuffle_hash"), "doc_id", "left"
    ).select("text", "doc_id", "own")
    return map_slices(
        with_counts,
        build_sets,
        "doc_id long, size long, digest binary, shingles array<long>",
    )


def _deduplicate_sets(doc_sets: DataFrame) -> DataFrame:
    """Deduplicate sets, adding ``first_id``, ``copies`` and a ``set_id`` that is stable only once materialized."""
    sets = doc_sets.groupBy("digest", "size").agg(
        F.min("doc_id").alias("first_id"),
        F.count("*").alias("copies"),
        F.first("shingles").alias("shingles"),
    )
    return sets.withColumn("set_id", F.monotonically_increasing_id())


def _group_by_template(variants: DataFrame) -> DataFrame:
    return variants.groupBy(_TEMPLATE_KEY).agg(
        F.min("set_id").alias("set_id"),
        F.min("first_id").alias("first_id"),
        F.sum("copies").alias("copies"),
    )


def _rarest_shingles(sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Return the shared shingles in each set's rarest-first prefix, with a count and digest of all its shared shingles.

    A set's prefix always overlaps the shorter ``indexed`` prefix of any similar set of equal or smaller size.
    """
    tokens = sets.select("set_id", "size", F.explode("shingles").alias("shingle"))
    rank_window = Window.partitionBy("set_id").orderBy(F.desc("holders"), "shingle")
    set_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    hashes = {"low": F.col("shingle"), "high": F.xxhash64("shingle")}
    ranked = _shared(tokens).withColumns(
        {
            "place": F.row_number().over(rank_window),
            "shared": F.count("*").over(set_window),
            "shared_digest": F.struct(
                *(
                    F.bit_xor(col).over(set_window).alias(name)
                    for name, col in hashes.items()
                )
            ),
        }
    )
    prefixes = ranked.filter(_meets_ratio(F.col("place"), ratio, F.col("size"))).drop(
        "holders"
    )
    return prefixes.withColumn("indexed", _links_equal_size_sets(F.col("place"), ratio))


def _shared_prefix_shingles(prefixes: DataFrame, templates: DataFrame) -> DataFrame:
    """Return each template's prefix shingles that occur in another's prefix, with their frequency as ``holders``."""
    template_prefixes = prefixes.select("set_id", "size", "shingle", "indexed").join(
        templates, "set_id", "semi"
    )
    return materialize(_shared(materialize(template_prefixes)))


def _shared(tokens: DataFrame) -> DataFrame:
    """Keep rows whose shingle occurs more than once, adding its frequency as ``holders``.

    The counts are materialized before the join so that Spark can split partitions skewed by a hot shingle.
    """
    counts = (
        tokens.groupBy("shingle")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    return tokens.join(materialize(counts), "shingle")


def _assign_blocks(indexed: DataFrame, tile_shingles: int) -> DataFrame:
    """Assign each indexed set to a ``block``, using its most frequent indexed shingle as the blocking key (``family``).

    Large families are salted across dedicated blocks, and small families are hashed into shared blocks.
    """
    blocking_keys = materialize(
        indexed.groupBy("set_id", "size").agg(
            F.max(F.struct("holders", "shingle"))["shingle"].alias("family")
        )
    )
    family_loads = materialize(
        blocking_keys.groupBy("family").agg(
            (_total_load() / tile_shingles).alias("tiles")
        )
    )
    n_shared_blocks = math.ceil(family_loads.agg(F.sum("tiles")).first()[0] or 1)
    salted_block = F.xxhash64("family", F.pmod(F.xxhash64("set_id"), F.ceil("tiles")))
    block = F.when(F.col("tiles") > 0.125, salted_block).otherwise(
        F.pmod(F.xxhash64("family"), F.lit(n_shared_blocks))
    )
    return materialize(
        blocking_keys.join(family_loads, "family").select(
            "set_id", block.alias("block")
        )
    )


def _tiles(prefixes: DataFrame, ratio: Fraction, tile_shingles: int) -> DataFrame:
    """Assign sets to ``(block, lane)`` tiles on the index side (``resident``), the probe side (``visitor``) or both."""
    indexed = prefixes.filter("indexed")
    blocks = _assign_blocks(indexed, tile_shingles)
    sort_key = F.struct("size", "set_id")
    postings = (
        indexed.join(blocks, "set_id")
        .groupBy("shingle", "block")
        .agg(F.min(sort_key).alias("lowest"), F.max("size").alias("largest"))
    )
    probes = materialize(
        prefixes.join(materialize(postings), "shingle")
        .filter(
            (F.col("lowest") < sort_key)
            & _meets_ratio(F.col("largest"), ratio, F.col("size"))
        )
        .select("block", "set_id", "size")
        .distinct()
    )
    lanes = materialize(
        probes.groupBy("block").agg(
            F.ceil(_total_load() / tile_shingles).alias("lanes")
        )
    )
    salt = F.pmod(F.hash("set_id"), "lanes")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
    probe_side = probes.join(lanes, "block").select(
        "set_id", "block", salt.alias("lane"), F.lit(False).alias("home")
    )
    index_side = blocks.join(lanes, "block").select(
        "set_id", "block", all_salts, F.lit(True)
    )
    return materialize(
        probe_side.union(index_side)
        .groupBy("set_id", "block", "lane")
        .agg(F.max("home").alias("resident"), (~F.min("home")).alias("visitor"))
    )


def _join_tiles(sets: DataFrame, tiles: DataFrame, ratio: Fraction) -> DataFrame:
    """Run the similarity join per tile, returning each matched set's linked document count and union-find ``root``.

    A pair is compared only in the block of its smaller set, so no link is counted twice.
    """

    def join_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("size", "ascending"), ("set_id", "ascending")])
        ids = tile["set_id"].to_numpy()
        copies = tile["copies"].to_numpy()
        index_rows, probe_rows = (
            np.flatnonzero(tile[role].to_numpy()) for role in ("resident", "visitor")
        )
        link_counts = np.zeros(len(ids), np.int64)
        roots = np.arange(len(ids))
        for a, b in find_similar_pairs(
            *from_lists(tile["shingles"]), index_rows, probe_rows, ratio
        ):
            np.add.at(link_counts, a, copies[b])
            np.add.at(link_counts, b, copies[a])
            roots = _union_roots(roots, a, b)
        return pa.table(
            {"set_id": ids, "root": ids[roots], "links": link_counts}
        ).filter(link_counts > 0)

    tiled_sets = sets.select("set_id", "size", "shingles").join(
        tiles.hint("shuffle_hash"), "set_id"
    )
    tiled_sets = tiled_sets.repartition(
        settings.get_parallelism(sets.sparkSession), "block", "lane"
    )
    return tiled_sets.groupBy("block", "lane").applyInArrow(
        join_tile, "set_id long, root long, links long"
    )


def _union_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Add the edges ``(a, b)`` to a union-find forest and return the root of every node."""
    while (roots_differ := roots[a] != roots[b]).any():
        a = roots[a[roots_differ]]
        b = roots[b[roots_differ]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _template_links(templates: DataFrame, links: DataFrame) -> DataFrame:
    """Return each template's ``documents`` count, per-document ``links`` to other templates, and ``component``."""
    labels = connected_components(
        links.select(F.col("set_id").alias("a"), F.col("root").alias("b"))
    )
    labels = labels.withColumnRenamed("node", "set_id")
    min_ids = materialize(
        labels.join(templates, "set_id")
        .groupBy("component")
        .agg(F.min("first_id").alias("name"))
    )
    components = labels.join(min_ids, "component").select("set_id", "name")
    degrees = links.groupBy("set_id").agg(F.sum("links").alias("links"))
    linked = templates.join(components, "set_id", "left").join(
        degrees, "set_id", "left"
    )
    component = F.coalesce("name", "first_id").alias("component")
    return materialize(
        linked.select(
            *_TEMPLATE_KEY, F.col("copies").alias("documents"), "links", component
        )
    )


def _assign_components(
    sets: DataFrame, variants: DataFrame, templates: DataFrame, ratio: Fraction
) -> DataFrame:
    """Return ``component_id`` and ``n_links`` for each set, keyed by ``digest``."""
    n_siblings = F.when(
        _links_equal_size_sets(F.col("shared"), ratio),
        F.col("documents") - F.col("copies"),
    ).otherwise(0)
    links = (n_siblings + F.coalesce("links", F.lit(0))).alias("links")
    linked = (
        variants.join(templates, _TEMPLATE_KEY)
        .select("set_id", "component", links)
        .filter("links > 0")
    )
    return sets.join(linked, "set_id", "left").select(
        "digest",
        F.coalesce("component", "first_id").alias("component_id"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
    )


def _links_equal_size_sets(overlap: Column, ratio: Fraction) -> Column:
    """Check whether ``overlap`` meets the Jaccard threshold for two sets that both have the row's ``size``."""
    return _meets_ratio(overlap, 2 * ratio / (1 + ratio), F.col("size"))


def _meets_ratio(count: Column, ratio: Fraction, size: Column) -> Column:
    return count.cast("long") * ratio.denominator >= size * ratio.numerator


def _total_load() -> Column:
    return F.sum(F.greatest("size", F.lit(_MIN_SET_LOAD)))
