"""Pack tokenised documents into training sequences that each hold the same mixture of sources."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinlake import settings
from clinlake.llm.arrays import (
    counts_to_offsets,
    from_binary,
    from_lists,
    offsets_to_row_indices,
    ranges,
    to_binary,
    to_lists,
)
from clinlake.llm.batches import (
    select_texts_with_id,
    map_slices,
    iter_slices,
    with_computed_columns,
)
from clinlake.llm.round_robin import UNITS, Schedule
from clinlake.llm.tokenizer import Vocabulary, read_vocabulary
from clinlake.storage import materialize

PIECE_SCHEMA = (
    "doc_id long, source string, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "token_ids binary"
)
_ROW_KEY = ["doc_id", "row_hash"]
_BUCKET_ROWS = 100_000


def pack_mixture(
    documents: DataFrame,
    vocabulary_path: str | None = None,
    window: int = 2048,
    shares: Mapping[str, float] | None = None,
    eos_id: int = 1,
    min_quantum: int = 16,
    seed: int = 0,
) -> DataFrame:
    """Tokenise documents and pack them into sequences of ``window`` tokens by deficit round-robin over ``source``.

    Returns one row per piece: a span of ``length`` tokens from ``start`` in a document, placed at ``offset`` in
    sequence ``sequence_id``. ``token_ids`` holds the span as little-endian 32-bit integers, and ``doc_tokens`` is the
    document's token count including the trailing ``eos_id``. Every token is in exactly one piece, and only the last
    sequence can be partially filled.

    ``shares`` maps sources to their target share of each sequence. Unlisted sources split the remainder by size, so by
    default each sequence matches the corpus distribution. An exhausted source's share is redistributed proportionally.
    Unlisted sources that would get fewer than ``min_quantum`` tokens per sequence share one queue with documents whose
    source is null. A second round-robin fills that queue: each source has its own quantum and deficit counter, and
    accumulates credit until it can emit ``min_quantum`` tokens at once. This keeps it within about one turn of its
    share without over-fragmenting its documents. Within a source, documents are ordered by a hash of ``doc_id`` and
    ``seed``. The result is independent of input partitioning.

    Null or empty text is encoded as just ``eos_id``. Rows with a null id are dropped, duplicate rows are packed once,
    and other columns are ignored. Each text is tokenised once and never shuffled; its token ids are shuffled once.
    """
    shares = dict(shares or {})
    if any(share <= 0 for share in shares.values()) or sum(shares.values()) > 1 + 1e-9:
        raise ValueError("shares must be positive and add up to at most 1")
    vocabulary = Vocabulary(read_vocabulary(vocabulary_path))
    id_dtype = "<u2" if max(vocabulary.size, eos_id + 1) <= 1 << 16 else "<u4"
    tokens_df = materialize(_tokenise(documents, vocabulary, eos_id, id_dtype))
    doc_sizes_df = materialize(tokens_df.drop("ids").distinct())
    queue_col, schedule = _plan_schedule(doc_sizes_df, shares, window, min_quantum)
    queued_df = _with_source_starts(doc_sizes_df.withColumn("queue", queue_col), seed)
    queued_df = _with_runs(queued_df, schedule, window, min_quantum, seed)

    def split_into_pieces(batch: pa.RecordBatch) -> dict:
        (run_starts, doc_offsets), (run_lengths, _) = from_lists(
            batch["run_starts"]
        ), from_lists(batch["run_tokens"])
        doc_idx = offsets_to_row_indices(doc_offsets)
        token_offsets = counts_to_offsets(run_lengths)
        queue_ids = batch["queue"].to_numpy()[doc_idx]
        starts_in_doc = token_offsets[:-1] - token_offsets[doc_offsets[doc_idx]]
        placements = []
        for queue_id in np.unique(queue_ids):
            queue_runs = np.flatnonzero(queue_ids == queue_id)
            local_idx, *placement = schedule.place(
                queue_id,
                run_starts[queue_runs],
                run_starts[queue_runs] + run_lengths[queue_runs],
            )
            placements.append((queue_runs[local_idx], *placement))
        run_idx, start, length, position = _split_at_windows(
            *map(np.concatenate, zip(*placements)), window
        )
        return {
            **{
                name: batch[name].take(doc_idx[run_idx])
                for name in ("doc_id", "source", "doc_tokens")
            },
            "start": starts_in_doc[run_idx] + start - run_starts[run_idx],
            "length": length,
            "sequence_id": position // window,
            "offset": position % window,
            "token_ids": to_binary(
                from_binary(batch["ids"], id_dtype)[0].astype("<u4"),
                counts_to_offsets(length),
            ),
        }

    docs_df = tokens_df.select(*_ROW_KEY, "ids")
    if doc_sizes_df.count() < tokens_df.count():
        docs_df = docs_df.dropDuplicates(_ROW_KEY)
    docs_df = docs_df.join(queued_df.hint("shuffle_hash"), _ROW_KEY)
    docs_df = docs_df.select(
        "ids", "doc_id", "source", "doc_tokens", "queue", "run_starts", "run_tokens"
    )
    return map_slices(docs_df, split_into_pieces, PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, the ``doc_ids`` and ``lengths`` of its pieces, and ``input_ids``.

    ``input_ids`` is padded to ``window`` unless its length is a power of two.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "token_ids"))
    )
    sequences_df = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    concatenated_ids = F.aggregate(
        F.col("pieces.token_ids"), F.lit(b""), lambda acc, x: F.concat(acc, x)
    )

    def pad_batch(batch: pa.RecordBatch) -> dict:
        ids, offsets = from_binary(batch["ids"], "<u4")
        lengths = np.diff(offsets)
        padded_offsets = counts_to_offsets(
            np.where(lengths & (lengths - 1), window, lengths)
        )
        padded = np.full(padded_offsets[-1], pad_id, np.int32)
        padded[ranges(padded_offsets[:-1], lengths)] = ids
        return {"input_ids": to_lists(padded, padded_offsets)}

    return with_computed_columns(
        sequences_df, pad_batch, "input_ids array<int>", ids=concatenated_ids
    ).select(
        "sequence_id",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
        "input_ids",
    )


def _tokenise(
    documents: DataFrame, vocabulary: Vocabulary, eos_id: int, id_dtype: str
) -> DataFrame:
    def tokenise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = vocabulary.encoder()
        eos = np.array([eos_id], np.uint32)
        for chunk in (chunk for batch in batches for chunk in iter_slices(batch)):
            encoded = [encode(text) for text in chunk["text"].to_pylist()]
            counts = np.array([len(ids) + 1 for ids in encoded])
            ids = np.concatenate(
                [ids for token_ids in encoded for ids in (token_ids, eos)]
            ).astype(id_dtype)
            output_batch = chunk.drop_columns("text").append_column(
                "doc_tokens", pa.array(counts)
            )
            yield output_batch.append_column(
                "ids", to_binary(ids, counts_to_offsets(counts))
            )

    texts_df = select_texts_with_id(documents, F.col("source").cast("string"))
    texts_df = texts_df.withColumn("row_hash", F.xxhash64("text", "source"))
    return texts_df.mapInArrow(
        tokenise_batches,
        "doc_id long, source string, row_hash long, doc_tokens long, ids binary",
    )


def _plan_schedule(
    doc_sizes_df: DataFrame, shares: dict[str, float], window: int, min_quantum: int
) -> tuple[Column, Schedule]:
    """Return an expression for each document's queue id, and the schedule of all queues. The shared queue is last."""
    total_tokens = doc_sizes_df.agg(F.sum("doc_tokens")).first()[0] or 0
    source_sizes_df = (
        doc_sizes_df.filter(F.isnotnull("source"))
        .groupBy("source")
        .agg(F.sum("doc_tokens").alias("tokens"))
    )
    has_dedicated_queue = F.col("source").isin(list(shares)) | (
        F.col("tokens") * window >= total_tokens * min_quantum
    )
    queue_sizes = dict(sorted(source_sizes_df.filter(has_dedicated_queue).collect()))
    # If the shared queue is small enough to over-fragment its documents, add the smallest source with no target share.
    if 0 < (
        total_tokens - sum(queue_sizes.values())
    ) * window < total_tokens * min_quantum and (
        unlisted := sorted(queue_sizes.keys() - shares)
    ):
        del queue_sizes[min(unlisted, key=queue_sizes.get)]
    queue_map = F.create_map(
        *(
            F.lit(item)
            for queue_id, source in enumerate(queue_sizes)
            for item in (source, queue_id)
        )
    )
    queue_col = F.coalesce(
        queue_map.cast("map<string, int>")[F.col("source")], F.lit(len(queue_sizes))
    )

    queue_sizes[None] = total_tokens - sum(queue_sizes.values())
    unlisted_tokens = sum(
        tokens for source, tokens in queue_sizes.items() if source not in shares
    )
    remaining_share = max(1 - sum(shares.values()), 1e-12)
    weights = [
        shares.get(source, remaining_share * tokens / max(unlisted_tokens, 1))
        for source, tokens in queue_sizes.items()
    ]
    return queue_col, Schedule.plan(list(queue_sizes.values()), weights, window)


def _with_source_starts(doc_sizes_df: DataFrame, seed: int) -> DataFrame:
    """Add ``source_start``, each document's token offset within its source, and ``sender``, a null-safe join key."""
    sort_key = F.xxhash64("doc_id", F.lit(seed))
    bucket = F.shiftright(
        sort_key,
        64 - math.ceil(math.log2(_bucket_count(doc_sizes_df, doc_sizes_df.count()))),
    )
    bucketed_df = doc_sizes_df.withColumns(
        {"sender": F.struct("source"), "bucket": bucket}
    )
    return _with_sum_before(
        bucketed_df, "source_start", "doc_tokens", "sender", sort_key, *_ROW_KEY
    )


def _with_runs(
    queued_df: DataFrame, schedule: Schedule, window: int, min_quantum: int, seed: int
) -> DataFrame:
    """Add ``run_starts`` and ``run_tokens``: the queue offset and length of each of a document's token runs."""
    single_run_df = queued_df.withColumns(
        {"run_starts": F.array("source_start"), "run_tokens": F.array("doc_tokens")}
    )
    is_shared = F.col("queue") == len(schedule.totals) - 1
    shared_tokens = int(schedule.totals[-1])
    if not shared_tokens:
        return single_run_df
    shared_df = materialize(queued_df.filter(is_shared))
    source_sizes_df = shared_df.groupBy("sender").agg(
        F.sum("doc_tokens").alias("source_tokens")
    )
    if source_sizes_df.count() == 1:
        return single_run_df

    n_rounds = math.ceil(schedule.totals.sum() / window)
    runs_df = _split_at_turns(
        shared_df.join(source_sizes_df, "sender"), n_rounds, min_quantum, seed
    )
    n_buckets = _bucket_count(
        shared_df, shared_df.count() + shared_tokens / max(min_quantum, 1)
    )
    runs_df = runs_df.withColumn(
        "bucket", F.floor(F.col("round") * (n_buckets / n_rounds))
    )
    runs_df = _with_sum_before(
        runs_df, "start", "tokens", "queue", "round", "phase", "sender", "first"
    )
    doc_runs_df = runs_df.groupBy(_ROW_KEY).agg(
        F.sort_array(F.collect_list(F.struct("start", "tokens"))).alias("runs")
    )
    run_columns = {
        "run_starts": F.col("runs.start"),
        "run_tokens": F.col("runs.tokens"),
    }
    return single_run_df.filter(~is_shared).unionByName(
        shared_df.join(doc_runs_df, _ROW_KEY).withColumns(run_columns).drop("runs")
    )


def _split_at_turns(
    shared_df: DataFrame, n_rounds: int, min_quantum: int, seed: int
) -> DataFrame:
    """Return one row per document and turn, with its source offset (``first``), length (``tokens``) and ``round``.

    Each source's tokens are spread over all rounds in equal turns of at least ``min_quantum`` tokens, at most one turn
    per round. ``phase`` sets its initial deficit, which staggers small sources so they aren't all scheduled at once.
    """
    n_turns = F.expr(
        f"least(greatest(source_tokens div {max(min_quantum, 1)}, 1), {n_rounds})"
    )
    phase = F.pmod(F.xxhash64("sender", F.lit(seed)), F.lit(UNITS)) / UNITS
    doc_turns = F.sequence(
        F.expr(f"((source_start + 1) * {UNITS} - 1) div credit"),
        F.expr(f"((source_start + doc_tokens) * {UNITS} - 1) div credit"),
    )
    start = F.expr(f"greatest(source_start, turn * credit div {UNITS})")
    end = F.expr(f"least(source_start + doc_tokens, (turn + 1) * credit div {UNITS})")
    scheduled_round = F.floor(
        (F.col("turn") + F.col("phase")) * (n_rounds / F.col("turns"))
    )
    return (
        shared_df.withColumns({"turns": n_turns, "phase": phase})
        .withColumn(
            "credit", F.expr(f"(source_tokens * {UNITS} + turns - 1) div turns")
        )
        .withColumn("turn", F.explode(doc_turns))
        .withColumns({"first": start, "tokens": end - start, "round": scheduled_round})
        .select(*_ROW_KEY, "queue", "sender", "phase", "round", "first", "tokens")
    )


def _bucket_count(df: DataFrame, n_rows: float) -> float:
    return max(4 * settings.get_parallelism(df.sparkSession), n_rows / _BUCKET_ROWS)


def _with_sum_before(
    df: DataFrame,
    output_col: str,
    value_col: str,
    group_col: str,
    *order_cols: Column | str,
) -> DataFrame:
    """Add the exclusive prefix sum of ``value_col`` per ``group_col``, ordered by ``bucket`` and then ``order_cols``.

    The sum is computed in two stages, within buckets and across them, so a skewed group is spread evenly over tasks.
    """

    def sum_preceding(window_spec: Window) -> Column:
        return F.sum(value_col).over(
            window_spec.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col(value_col)

    bucket_starts_df = (
        df.groupBy(group_col, "bucket")
        .agg(F.sum(value_col).alias(value_col))
        .select(
            group_col,
            "bucket",
            sum_preceding(Window.partitionBy(group_col).orderBy("bucket")).alias(
                "base"
            ),
        )
    )
    offset_in_bucket = sum_preceding(
        Window.partitionBy(group_col, "bucket").orderBy(*order_cols)
    )
    return (
        df.join(bucket_starts_df, [group_col, "bucket"])
        .withColumn(output_col, F.col("base") + offset_in_bucket)
        .drop("bucket", "base")
    )


def _split_at_windows(
    run_idx: np.ndarray,
    start: np.ndarray,
    length: np.ndarray,
    position: np.ndarray,
    window: int,
) -> tuple[np.ndarray, ...]:
    """Sort spans by run and split any that cross a sequence boundary."""
    order = np.argsort(run_idx, kind="stable")
    first_sequence = position[order] // window
    n_sequences = (position + length - 1)[order] // window - first_sequence + 1
    span_idx = np.repeat(order, n_sequences)
    sequence_ids = ranges(first_sequence, n_sequences)
    piece_start = np.maximum(position[span_idx], sequence_ids * window)
    piece_end = np.minimum((position + length)[span_idx], (sequence_ids + 1) * window)
    return (
        run_idx[span_idx],
        start[span_idx] + piece_start - position[span_idx],
        piece_end - piece_start,
        piece_start,
    )
