"""Approximate nearest neighbours by cosine similarity: search one small-world graph per shard and merge the results."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from clinlake import settings
from clinlake.llm.arrays import counts_to_offsets, from_lists, ranges, to_lists
from clinlake.llm.batches import arrow_schema
from clinlake.llm.small_world import SmallWorldGraph
from clinlake.storage import materialize

# One row per shard. Graph node n is row n of ``vectors``. ``ids`` is sorted by node, with ``copies[n]`` ids for node n.
INDEX_SCHEMA = (
    "dimension int, shard long, ids array<long>, copies array<int>, vectors binary, layer_sizes array<int>, "
    "neighbours array<int>"
)
_RESULT_SCHEMA = "query_id long, vec_id long, score double"
_QUERY_BATCH_SIZE = 256


def build_index(
    embeddings: DataFrame, shard_rows: int = 8_192, degree: int = 32, width: int = 64
) -> DataFrame:
    """Index the valid rows of ``embeddings`` (``vec_id``, ``embedding``) into a table that can be saved and reused.

    Rows are hash-partitioned by id into shards of about ``shard_rows``, so a heavily duplicated vector causes no
    skew. Within a shard, identical vectors share a node. Each node has up to ``degree`` neighbours per layer, chosen
    from the ``width`` nearest candidates. Rows are dropped if the id is null or the vector is null, empty, zero or
    has a null or non-finite component. Duplicate rows are indexed once, and other columns are ignored.
    """
    if not 4 <= degree <= width:
        raise ValueError("degree must be at least 4 and at most width")
    schema = arrow_schema(INDEX_SCHEMA)

    def build_shard(shard: pa.Table) -> pa.Table:
        rows = shard.sort_by("id")
        vectors, nodes = np.unique(_to_scaled_matrix(rows), axis=0, return_inverse=True)
        permutation = np.random.default_rng(0).permutation(len(vectors))
        nodes, ids = np.unique(
            np.column_stack([np.argsort(permutation)[nodes], rows["id"].to_numpy()]),
            axis=0,
        ).T
        graph = SmallWorldGraph.build(
            _l2_normalize(vectors[permutation]), degree, width
        )
        arrays = {
            "ids": ids,
            "copies": np.bincount(nodes),
            "layer_sizes": np.array(graph.layer_sizes),
            "neighbours": graph.neighbours,
        }
        list_columns = {
            name: to_lists(values, np.array([0, len(values)]))
            for name, values in arrays.items()
        }
        key_columns = {"dimension": rows["dimension"][:1], "shard": rows["part"][:1]}
        return pa.table(
            {
                **key_columns,
                **list_columns,
                "vectors": [vectors[permutation].tobytes()],
            },
            schema=schema,
        )

    sharded_df, shard_counts_df = _hash_partition(
        _filter_valid_embeddings(embeddings), shard_rows
    )
    # Each index row is megabytes in size, so keep to a few rows per file.
    n_shards = shard_counts_df.agg(F.sum("parts")).first()[0] or 0
    return materialize(
        _repartition_and_group(
            sharded_df, "dimension", "part", groups=n_shards
        ).applyInArrow(build_shard, INDEX_SCHEMA)
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 5,
    width: int = 96,
    block_rows: int = 8_192,
) -> DataFrame:
    """Find ``k`` approximate nearest neighbours for each query (``vec_id``, ``embedding``), excluding its own id.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the double-precision cosine similarity of the
    original vectors. Ties go to the smaller id. A query returns fewer rows if there are fewer candidates, and none if
    its vector is invalid. Only vectors of the same dimension are compared. Queries are deduplicated by id.

    Each task searches one shard for a block of about ``block_rows`` queries, with a beam width of ``width``.
    """
    return _search_shards(
        index,
        queries,
        lambda graph, unit_vectors: graph.search(unit_vectors, max(width, k + 1)),
        k,
        block_rows,
    )


def measure_recall(
    index: DataFrame,
    queries: DataFrame,
    k: int = 5,
    width: int = 96,
    block_rows: int = 8_192,
) -> float:
    """Return the recall@k of ``search_index``, for tuning its ``width`` on a given table.

    Ground truth comes from a brute-force search over the same shards and query blocks. A result counts as a hit if it
    scores at least as high as the last true neighbour. Recall is 1 if there are no true neighbours.
    """

    def search_brute_force(
        graph: SmallWorldGraph, unit_vectors: np.ndarray
    ) -> np.ndarray:
        n_candidates = min(max(width, k + 1), len(graph.vectors))
        return np.argpartition(unit_vectors @ graph.vectors.T, -n_candidates, axis=1)[
            :, -n_candidates:
        ]

    ground_truth_df = _search_shards(index, queries, search_brute_force, k, block_rows)
    expected_df = ground_truth_df.groupBy("query_id").agg(
        F.count("*").alias("wanted"), F.min("score").alias("least")
    )
    hits_df = (
        expected_df.join(
            search_index(index, queries, k, width, block_rows), "query_id", "left"
        )
        .groupBy("query_id", "wanted")
        .agg(F.count_if(F.col("score") >= F.col("least")).alias("found"))
    )
    return hits_df.agg(
        F.coalesce(F.sum("found") / F.sum("wanted"), F.lit(1.0))
    ).first()[0]


def _search_shards(
    index: DataFrame,
    queries: DataFrame,
    find_candidates: Callable[[SmallWorldGraph, np.ndarray], np.ndarray],
    k: int,
    block_rows: int,
) -> DataFrame:
    """Compute exact scores for each shard's candidates and return the top ``k`` per query across all shards."""
    schema = arrow_schema(_RESULT_SCHEMA)

    def search_shard(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        if not len(shard) or not len(query_block):
            return schema.empty_table()
        (ids, _), (copies, _), (layer_sizes, _), (neighbours, _) = (
            from_lists(shard[name])
            for name in ("ids", "copies", "layer_sizes", "neighbours")
        )
        vectors = np.frombuffer(shard["vectors"][0].as_py()).reshape(len(copies), -1)
        graph = SmallWorldGraph(
            _l2_normalize(vectors), layer_sizes.tolist(), neighbours
        )
        id_offsets = counts_to_offsets(copies)
        results = []
        for batch in (
            query_block.slice(start, _QUERY_BATCH_SIZE)
            for start in range(0, len(query_block), _QUERY_BATCH_SIZE)
        ):
            query_vectors = _to_scaled_matrix(batch)
            candidates = find_candidates(graph, _l2_normalize(query_vectors))
            query_idx = np.nonzero(candidates >= 0)[0]
            nodes = candidates[candidates >= 0]
            # Ties go to the smaller id, so each node only needs its first k ids, plus one in case of a self-match.
            n_ids = np.minimum(copies[nodes], k + 1)
            query_ids = batch["id"].to_numpy()[query_idx]
            scores = _cosine_similarities(query_vectors[query_idx], vectors[nodes])
            results.append(
                _top_k(
                    query_ids.repeat(n_ids),
                    ids[ranges(id_offsets[nodes], n_ids)],
                    scores.repeat(n_ids),
                    k,
                )
            )
        return pa.concat_tables(results)

    query_blocks_df, block_counts_df = _hash_partition(
        _filter_valid_embeddings(queries).dropDuplicates(["id"]), block_rows
    )
    shard_counts_df = index.groupBy("dimension").agg(
        (F.max("shard") + 1).alias("shards")
    )
    replicated_index_df = index.join(block_counts_df, "dimension").withColumn(
        "part", _explode_range("parts")
    )
    replicated_queries_df = query_blocks_df.join(
        materialize(shard_counts_df), "dimension"
    ).withColumn("shard", _explode_range("shards"))
    keys = ("dimension", "shard", "part")
    results_df = (
        _repartition_and_group(replicated_index_df, *keys)
        .cogroup(_repartition_and_group(replicated_queries_df, *keys))
        .applyInArrow(search_shard, _RESULT_SCHEMA)
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return results_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    vector = F.col("embedding")
    is_finite = F.forall(
        vector, lambda value: F.isnotnull(value) & (F.abs(value) < float("inf"))
    )
    valid_df = embeddings.filter(
        F.isnotnull("vec_id") & is_finite & F.exists(vector, lambda value: value != 0)
    )
    return valid_df.select(
        F.col("vec_id").cast("long").alias("id"),
        vector,
        F.size(vector).alias("dimension"),
    )


def _hash_partition(
    df: DataFrame, rows_per_partition: int
) -> tuple[DataFrame, DataFrame]:
    """Return ``df`` with a ``part`` column hashed from ``id``, and the partition count (``parts``) per dimension."""
    counts_df = materialize(
        df.groupBy("dimension").agg(
            F.ceil(F.count("*") / rows_per_partition).alias("parts")
        )
    )
    return (
        df.join(counts_df, "dimension")
        .withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
        .drop("parts"),
        counts_df,
    )


def _explode_range(count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count_col) - 1))


def _repartition_and_group(df: DataFrame, *keys: str, groups: int = 0) -> GroupedData:
    """Group with a fixed partition count, because AQE coalesces by byte size, a poor proxy for compute cost here."""
    return df.repartition(
        max(4 * settings.get_parallelism(df.sparkSession), groups), *keys
    ).groupBy(*keys)


def _to_scaled_matrix(table: pa.Table) -> np.ndarray:
    """The vectors in double precision, each scaled by a power of two, which avoids overflow and changes no cosine."""
    vectors = (
        from_lists(table["embedding"])[0].astype(np.float64).reshape(len(table), -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def _cosine_similarities(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))


def _top_k(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> pa.Table:
    order = np.lexsort((ids, -scores, query_ids))
    order = order[ids[order] != query_ids[order]]
    top_idx = order[
        np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order]) < k
    ]
    return pa.table(
        {
            "query_id": query_ids[top_idx],
            "vec_id": ids[top_idx],
            "score": scores[top_idx],
        }
    )
