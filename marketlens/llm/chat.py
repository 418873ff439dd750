"""Build training text from chat logs that store events rather than complete messages.

Each event has a ``conv_id``, the ``turn`` and ``message_id`` of its message, a sequence number
``seq``, a ``role``, a ``text`` and one of these values of ``kind``:

    message      starts the message with a role and initial text
    delta        appends streamed text
    edit         replaces the code points in [``start``, ``stop``), by default the whole text
    regenerate   discards the accumulated text and restarts the message
    delete       marks the message deleted until a later message or regenerate event

The log is partitioned by conversation and sorted, then replayed and rendered in one streaming pass.
Conversations are split into segments of a fixed number of turns to spread large ones across tasks.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import batched, chain, groupby
from operator import attrgetter, itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketlens.llm.chat_template import ChatTemplate, Message
from marketlens.llm.frames import Batches, split_batches, text_or_empty

TURNS_PER_SEGMENT = 1024

_EVENT_KINDS = ("message", "delta", "edit", "regenerate", "delete")
_OPTIONAL_COLUMNS = ("message_id", "start", "stop")
_ROWS_PER_BATCH = 64
_FORMATTED_SCHEMA = "segment long, n_turns int, text string, loss_spans array<struct<start int, stop int>>"
_DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


class _Event(NamedTuple):
    """A chat log event. The field order defines the sort order."""

    conv_id: object
    segment: int
    turn: int | None
    message_id: object
    seq: int | None
    kind: str
    role: str
    text: str
    start: int | None
    stop: int | None


def format_conversations(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_segment: int = TURNS_PER_SEGMENT,
) -> DataFrame:
    """Return ``n_turns``, ``text`` and ``loss_spans`` for each ``conv_id`` and ``segment``.

    Messages are ordered by turn and id, and events by ``seq``, nulls first. A message's events are
    deduplicated on ``seq``, keeping the first in sort order, so redelivery is idempotent. Events
    with a null or unknown kind are ignored. Null text is treated as empty, and long text is never
    truncated. A null or empty role keeps the previous role, and a null ``conv_id`` is treated as a
    regular conversation. ``message_id``, ``start`` and ``stop`` are optional, extra columns are
    ignored, and an empty log produces an empty result.
    """

    def format_segments(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, segment in groupby(
            map(_Event._make, rows), attrgetter("conv_id", "segment")
        ):
            histories = groupby(segment, attrgetter("turn", "message_id"))
            messages = [
                message
                for _, history in histories
                if (message := _replay_events(history))
            ]
            yield *key, len(messages), *template.render(messages)

    missing_columns = [name for name in _OPTIONAL_COLUMNS if name not in events.columns]
    sorted_events = (
        events.where(col("kind").isin(*_EVENT_KINDS))
        .withColumns(dict.fromkeys(missing_columns, lit(None).cast("long")))
        .withColumns({"role": text_or_empty("role"), "text": text_or_empty("text")})
        .withColumn("segment", expr(f"greatest(turn, 0) DIV {turns_per_segment}"))
        .select(*_Event._fields)
        .repartition("conv_id", "segment")
        .sortWithinPartitions(*_Event._fields)
    )
    return _map_rows(sorted_events, format_segments, _FORMATTED_SCHEMA)


def compute_conversation_digests(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted text and compute per-conversation digests to validate against the source.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. ``loss_chars``
    and ``loss_sha256`` cover the unescaped text in the loss spans. Hashing is order-dependent, so a
    single task streams all segments of a conversation, holding one at a time.
    """

    def compute_digests(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, segments in groupby(rows, itemgetter(0)):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0
            for _, _, text, loss_spans in segments:
                messages = template.parse(text)
                loss_text = "".join(
                    template.unescape(text[span["start"] : span["stop"]])
                    for span in loss_spans
                )
                turns_hash.update(
                    "".join(f"{role}\n{body}\n" for role, body in messages).encode()
                )
                loss_hash.update(loss_text.encode())
                n_turns += len(messages)
                loss_chars += len(loss_text)
                formatted_chars += len(text)
            yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars

    sorted_segments = (
        formatted.select("conv_id", "segment", "text", "loss_spans")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "segment")
    )
    return _map_rows(sorted_segments, compute_digests, _DIGEST_SCHEMA)


def _replay_events(history: Iterable[_Event]) -> Message | None:
    """Replay a message's events and return its final state, or None if it was deleted."""
    role, parts, is_deleted = "", [], False
    for _, deliveries in groupby(history, attrgetter("seq")):
        event = next(deliveries)
        role = event.role or role
        match event.kind:
            case "message" | "regenerate":
                parts, is_deleted = [event.text], False
            case "delta":
                parts.append(event.text)
            case "edit":
                text = "".join(parts)
                start = max(event.start or 0, 0)
                stop = len(text) if event.stop is None else max(event.stop, start)
                parts = [text[:start], event.text, text[stop:]]
            case "delete":
                is_deleted = True
    return None if is_deleted else Message(role, "".join(parts))


def _map_rows(
    df: DataFrame,
    transform: Callable[[Iterator[tuple]], Iterator[tuple]],
    result_ddl: str,
) -> DataFrame:
    """Stream each partition's rows through ``transform``.

    ``transform`` must yield ``conv_id`` followed by the columns defined in ``result_ddl``.
    """
    schema = StructType([df.schema["conv_id"], *StructType.fromDDL(result_ddl)])
    row_type = pa.struct(to_arrow_schema(schema))

    def map_partition(batches: Batches) -> Batches:
        tuples = (
            zip(*batch.to_pydict().values()) for batch in split_batches(batches, "text")
        )
        for results in batched(transform(chain.from_iterable(tuples)), _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_struct_array(pa.array(results, row_type))

    return df.mapInArrow(map_partition, schema)
