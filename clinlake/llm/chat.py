"""Rebuild conversations from their event logs, and render them as training text with a loss mask.

Event logs follow ``EVENT_SCHEMA``. ``conv_id``, ``turn`` and ``message_id`` identify and order messages,
``seq`` orders the events within a message, and ``kind`` is the event type:

- ``message`` starts a message with a ``role`` and initial ``text``;
- ``delta`` appends streamed text;
- ``edit`` replaces the text;
- ``regenerate`` discards the text and restarts the message, even after a deletion;
- ``delete`` removes the message, and subsequent deltas and edits do not restore it.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterable, Iterator, Sequence
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.llm.batches import SLICE_BYTES, arrow_schema, iter_slices, sanitize_text
from clinlake.llm.chat_template import ChatTemplate

EVENT_SCHEMA = "conv_id long, turn long, message_id long, seq long, kind string, role string, text string"
FORMATTED_SCHEMA = (
    "conv_id long, section long, part int, whole boolean, n_turns long, formatted string, "
    "loss_spans array<struct<start: bigint, end: bigint>>"
)
_DIGEST_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_DIGEST_BATCH_SIZE = 4_096


def turns_to_events(turns: DataFrame) -> DataFrame:
    """Convert completed turns (``conv_id``, ``turn``, ``role``, ``text``) to one ``message`` event per row."""
    null_long = F.lit(None).cast("long")
    kind = F.lit("message").alias("kind")
    return turns.select(
        "conv_id",
        "turn",
        null_long.alias("message_id"),
        null_long.alias("seq"),
        kind,
        "role",
        "text",
    )


def format_conversations(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Sequence[str] = ("assistant",),
    section_turns: int = 128,
    part_chars: int = 4_000_000,
) -> DataFrame:
    """Replay each conversation's events and render the final messages in order.

    Returns ``FORMATTED_SCHEMA``. ``loss_spans`` are the code point ranges in ``formatted`` that cover message text
    from ``loss_roles``. Nearly all conversations fit in one row, flagged ``whole``. To keep long conversations from
    overloading a task, events are partitioned by conversation and ``section`` of ``section_turns`` turns, and a row
    ends after the turn that reaches ``part_chars``. Concatenating a conversation's rows in ``section`` and ``part``
    order gives its full text. The event log is shuffled once.

    Null text and roles are treated as empty strings. Null turns, message IDs and sequence numbers sort first, and rows
    with a null ``conv_id`` form a single conversation. Ties are broken by kind, role and text. Redelivered events
    with the same ``seq`` are deduplicated; if ``seq`` is null, every copy is applied. Unknown kinds and extra columns
    are ignored. A message with no start event begins at its first delta or edit. A conversation whose messages are
    all deleted produces a row with zero turns.
    """
    output_schema = arrow_schema(FORMATTED_SCHEMA)

    def render_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffer_size = [], 0
        for key, section_events in itertools.groupby(
            _iter_rows(batches), itemgetter("conv_id", "section", "continued")
        ):
            conv_id, section, continued = key
            for part, (row, is_last) in enumerate(
                _render_section(
                    _replay_events(section_events), template, loss_roles, part_chars
                )
            ):
                is_whole = is_last and not (part or section or continued)
                rows.append(
                    {
                        "conv_id": conv_id,
                        "section": section,
                        "part": part,
                        "whole": is_whole,
                        **row,
                    }
                )
                if (
                    buffer_size := buffer_size + len(row["formatted"]) + 1
                ) >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, output_schema)
                    rows, buffer_size = [], 0
        yield pa.RecordBatch.from_pylist(rows, output_schema)

    numeric_cols = [
        F.col(name).cast("long") for name in ("conv_id", "turn", "message_id", "seq")
    ]
    log_df = events.select(
        sanitize_text(), sanitize_text("role"), sanitize_text("kind"), *numeric_cols
    ).withColumns(
        {
            "conversation": F.struct("conv_id"),
            "section": F.expr(f"greatest(turn, 0) div {int(section_turns)}"),
        }
    )
    partition_keys = ["conversation", "section"]
    continued_df = (
        log_df.filter("section > 0")
        .groupBy("conversation")
        .agg((F.min("section") * 0).alias("section"))
    )
    return (
        log_df.repartition(*partition_keys)
        .join(
            continued_df.withColumn("continued", F.lit(True)).hint("shuffle_hash"),
            partition_keys,
            "left",
        )
        .sortWithinPartitions(
            "conv_id", "section", "turn", "message_id", "seq", "kind", "role", "text"
        )
        .select(
            "text",
            "conv_id",
            "section",
            "continued",
            "turn",
            "message_id",
            "seq",
            "kind",
            "role",
        )
        .mapInArrow(render_partition, FORMATTED_SCHEMA)
    )


def digest_conversations(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse and hash rendered conversations to verify that no text was lost or incorrectly masked.

    Returns per ``conv_id``: ``n_turns``; ``turns_sha256`` over each turn's newline-terminated role and text;
    ``loss_chars`` and ``loss_sha256`` of the unescaped text in the loss spans; and ``formatted_chars``. Hashing is
    order-dependent, so each multi-row conversation is streamed through a single task, one row at a time.
    """
    output_schema = arrow_schema(_DIGEST_SCHEMA)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = itertools.groupby(_iter_rows(batches), itemgetter("conv_id"))
        digests = (
            {"conv_id": conv_id, **_digest_conversation(parts, template)}
            for conv_id, parts in conversations
        )
        while rows := list(itertools.islice(digests, _DIGEST_BATCH_SIZE)):
            yield pa.RecordBatch.from_pylist(rows, output_schema)

    multi_row_df = (
        formatted_df.filter("NOT whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "section", "part")
    )
    single_row_df, multi_row_df = (
        df.select("formatted", "conv_id", "loss_spans").mapInArrow(
            digest_partition, _DIGEST_SCHEMA
        )
        for df in (formatted_df.filter("whole"), multi_row_df)
    )
    return single_row_df.union(multi_row_df)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        row
        for batch in batches
        for batch_slice in iter_slices(batch)
        for row in batch_slice.to_pylist()
    )


def _replay_events(sorted_events: Iterable[dict]) -> Iterator[tuple[str, str]]:
    """Replay sorted events and yield the final role and text of each message."""
    for _, message_events in itertools.groupby(
        sorted_events, itemgetter("turn", "message_id")
    ):
        role = ""
        chunks = []
        is_deleted = False
        previous_event = None
        for event in message_events:
            if event["seq"] is not None and event == previous_event:
                continue
            kind, previous_event = event["kind"], event
            if kind == "message":
                if chunks:
                    yield role, "".join(chunks)
                role = event["role"]
                chunks = [event["text"]]
                is_deleted = False
            elif kind == "regenerate" or (kind == "edit" and not is_deleted):
                role = event["role"] or role
                chunks = [event["text"]]
                is_deleted = False
            elif kind == "delta" and not is_deleted:
                role = role or event["role"]
                chunks.append(event["text"])
            elif kind == "delete":
                chunks, is_deleted = [], True
        if chunks:
            yield role, "".join(chunks)


def _render_section(
    messages: Iterable[tuple[str, str]],
    template: ChatTemplate,
    loss_roles: Sequence[str],
    part_chars: int,
) -> Iterator[tuple[dict, bool]]:
    """Render one section, yielding ``(row, is_last)`` for each part."""
    turns, spans, offset = [], [], 0
    for role, text in messages:
        if offset >= part_chars:
            yield {
                "n_turns": len(turns),
                "formatted": "".join(turns),
                "loss_spans": spans,
            }, False
            turns, spans, offset = [], [], 0
        prefix, body, suffix = template.render(role, text)
        if role in loss_roles:
            spans.append(
                {"start": offset + len(prefix), "end": offset + len(prefix) + len(body)}
            )
        turns.append(prefix + body + suffix)
        offset += len(turns[-1])
    yield {
        "n_turns": len(turns),
        "formatted": "".join(turns),
        "loss_spans": spans,
    }, True


def _digest_conversation(parts: Iterable[dict], template: ChatTemplate) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        counts["formatted_chars"] += len(part["formatted"])
        for role, text in template.parse(part["formatted"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            counts["n_turns"] += 1
        for span in part["loss_spans"]:
            text = template.unescape(part["formatted"][span["start"] : span["end"]])
            loss_hash.update(text.encode())
            counts["loss_chars"] += len(text)
    return {
        **counts,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
