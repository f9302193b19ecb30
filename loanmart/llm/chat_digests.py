"""Parse and hash formatted chats to verify that formatting is lossless."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame

from loanmart.llm.chat_template import parse, unescape
from loanmart.llm.tasks import Columns, slice_batches, map_partitions

_DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long"
)
_BATCH_ROWS = 1000


def compute_chat_digests(chats: DataFrame) -> DataFrame:
    """Compute one digest row per `conv_id` from the output of `format_chats`, in `part` order.

    Parts are hashed incrementally, so a conversation does not need to fit in memory. Null ids are
    grouped as one conversation, and rows with null text are skipped.

    Returns:
        `n_turns` and `turns_sha256` (over each turn's role, newline, text and newline),
        `loss_chars` and `loss_sha256` (over the unescaped loss spans), and `formatted_chars`.
    """
    parts = chats.selectExpr("CAST(conv_id AS long)", "part", "formatted", "loss_spans")
    partitioned = parts.filter("formatted IS NOT NULL").repartition("conv_id")
    return map_partitions(
        partitioned.sortWithinPartitions(*parts.columns[:3]),
        _digest_partition,
        _DIGEST_SCHEMA,
    )


def _digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    rows = (
        row
        for batch in slice_batches(batches, "formatted")
        for row in batch.to_pylist()
    )
    digests = (
        _digest_conversation(*chat)
        for chat in groupby(rows, key=lambda row: row["conv_id"])
    )
    while digest_batch := list(islice(digests, _BATCH_ROWS)):
        yield {
            name: [digest[name] for digest in digest_batch] for name in digest_batch[0]
        }


def _digest_conversation(conv_id: int | None, parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["formatted"])
        for role, text in parse(part["formatted"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            loss_text = unescape(part["formatted"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
    return {
        "conv_id": conv_id,
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }
