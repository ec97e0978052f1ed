"""Format conversations with typed content parts as training text."""

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelkin.llm.byte_pairs import BPETokenizer
from reelkin.llm.chat_template import (
    AttachmentTokenConfig,
    ChatRenderer,
    parse_turns,
    unescape,
)
from reelkin.llm.words import lengths_to_offsets

# A segment spans at most TURNS_PER_SEGMENT turn numbers, and ends with the turn that reaches CHARS_PER_SEGMENT.
TURNS_PER_SEGMENT = 1024
CHARS_PER_SEGMENT = 2**20

SEGMENT_SCHEMA = (
    "conv_id bigint, segment struct<block: bigint, piece: bigint>, n_turns bigint, text string, "
    "loss_spans array<struct<start: bigint, stop: bigint>>, "
    "attachments array<struct<type: string, uri: string, position: bigint, n_tokens: bigint>>, n_tokens bigint"
)
_AUDIT_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint, n_attachments bigint, n_tokens bigint"
)
_ROWS_PER_BATCH = 256


def format_chats(
    turns_df: DataFrame,
    tokenizer: BPETokenizer,
    attachment_config: AttachmentTokenConfig = AttachmentTokenConfig(),
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and either ``parts`` or ``text`` into ``SEGMENT_SCHEMA`` rows.

    ``parts`` is an array of structs with a ``type``: ``text`` (with ``text``), ``image`` (``uri``, ``width``,
    ``height``), ``audio`` (``uri``, ``seconds``) or ``document`` (``uri``, ``pages``). Attachments are replaced with
    inline placeholders. ``n_tokens`` is the length after expanding them, counting one token per turn marker.

    A typical conversation produces one row. A very large one is split at turn boundaries into rows that separate
    tasks can process; concatenate them in ``segment`` order to reassemble it.

    Every row is a turn, including duplicates. Turns are sorted by ``turn`` (nulls first), then role, then content.
    A null role or text is treated as empty, rows with a null ``conv_id`` form one conversation, and a long text is
    never split. Other columns, and ``parts`` with a different schema, are ignored. Empty input produces empty output.
    """
    schema = to_arrow_schema(StructType.fromDDL(SEGMENT_SCHEMA))

    def iter_segments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[dict, ChatRenderer]]:
        for (conv_id, block), rows in groupby(
            _rows(batches), key=lambda row: (row["conv_id"], row["block"])
        ):
            for piece, renderer in enumerate(_render_segments(rows, attachment_config)):
                yield {
                    "conv_id": conv_id,
                    "segment": {"block": block, "piece": piece},
                }, renderer

    def build_batch(pending: list[tuple[dict, ChatRenderer]]) -> pa.RecordBatch:
        texts = pa.array(
            [text for _, renderer in pending for text in renderer.prose],
            pa.large_string(),
        )
        token_offsets = lengths_to_offsets(tokenizer.count(texts))[
            lengths_to_offsets([len(renderer.prose) for _, renderer in pending])
        ]
        rows = [
            {
                **key,
                "n_turns": renderer.n_turns,
                "text": renderer.text,
                "loss_spans": renderer.loss_spans,
                "attachments": renderer.attachments,
                "n_tokens": stop
                - start
                + renderer.n_marks
                + sum(a["n_tokens"] for a in renderer.attachments),
            }
            for (key, renderer), start, stop in zip(
                pending, token_offsets, token_offsets[1:]
            )
        ]
        return pa.RecordBatch.from_pylist(rows, schema)

    def format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending, n_chars = [], 0
        for key, renderer in iter_segments(batches):
            pending.append((key, renderer))
            n_chars += renderer.n_chars
            if n_chars >= CHARS_PER_SEGMENT:
                yield build_batch(pending)
                pending, n_chars = [], 0
        if pending:
            yield build_batch(pending)

    typed_df = turns_df.selectExpr(
        "bigint(conv_id) AS conv_id",
        f"greatest(bigint(turn), 0) DIV {TURNS_PER_SEGMENT} AS block",
        "bigint(turn) AS turn",
        "coalesce(string(role), '') AS role",
        f"{_parts_expr(turns_df)} AS parts",
    )
    return (
        typed_df.repartition("conv_id", "block")
        .sortWithinPartitions(*typed_df.columns)
        .mapInArrow(format_partition, SEGMENT_SCHEMA)
    )


def audit_chats(segments_df: DataFrame) -> DataFrame:
    """Parse formatted conversations, and compute checksums of their turns and of the text in their loss spans.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. Hashing is sequential, so a
    single task streams through a conversation's segments without holding them all in memory.
    """
    schema = to_arrow_schema(StructType.fromDDL(_AUDIT_SCHEMA))

    def audit_conversation(conv_id: int | None, rows: Iterator[dict]) -> dict:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        totals = dict.fromkeys(
            ["n_turns", "loss_chars", "formatted_chars", "n_attachments", "n_tokens"], 0
        )
        for row in rows:
            for role, text in parse_turns(row["text"]):
                turns_hash.update(f"{role}\n{text}\n".encode())
                totals["n_turns"] += 1
            for span in row["loss_spans"]:
                loss_text = unescape(row["text"][span["start"] : span["stop"]])
                loss_hash.update(loss_text.encode())
                totals["loss_chars"] += len(loss_text)
            totals["formatted_chars"] += len(row["text"])
            totals["n_attachments"] += len(row["attachments"])
            totals["n_tokens"] += row["n_tokens"]
        return {
            "conv_id": conv_id,
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
            **totals,
        }

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audits = (
            audit_conversation(*conversation)
            for conversation in groupby(_rows(batches), key=lambda row: row["conv_id"])
        )
        while batch_rows := list(islice(audits, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, schema)

    return (
        segments_df.repartition("conv_id")
        .sortWithinPartitions("conv_id", "segment")
        .mapInArrow(audit_partition, _AUDIT_SCHEMA)
    )


def _parts_expr(turns_df: DataFrame) -> str:
    """Build the SQL expression for a row's parts, falling back to its ``text`` if it has none."""
    dtypes = dict(turns_df.dtypes)
    fallback = f"array(named_struct('type', 'text', 'text', string({'text' if 'text' in dtypes else 'NULL'})))"
    parts_type = dtypes.get("parts", "")
    if (
        not parts_type.startswith("array<struct<")
        or "type" not in turns_df.schema["parts"].dataType.elementType.names
    ):
        return fallback
    fields = "type string, text string, uri string, width double, height double, seconds double, pages double"
    return f"from_json(coalesce(to_json(parts), to_json({fallback})), 'array<struct<{fields}>>')"


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()


def _render_segments(
    rows: Iterator[dict], attachment_config: AttachmentTokenConfig
) -> Iterator[ChatRenderer]:
    renderer = ChatRenderer(attachment_config)
    for row in rows:
        if renderer.n_chars >= CHARS_PER_SEGMENT:
            yield renderer
            renderer = ChatRenderer(attachment_config)
        renderer.visit_turn(row["role"], row["parts"])
    yield renderer
