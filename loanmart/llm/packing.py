"""Pack documents into training windows that each mix the sources in configured proportions.

Each source is a queue of tokens. Deficit round-robin merges the queues into one stream, which is
split into windows. Only the last window is padded. A task only needs its documents' offsets in
their queues, so a source that dominates the corpus is never gathered into a single partition.

When there are many sources, the smaller ones are first interleaved proportionally into one shared
queue.
"""

from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    collect_list,
    desc,
    explode,
    expr,
    lit,
    sort_array,
    struct,
    when,
)

from loanmart.llm.arrays import (
    from_binary_array,
    group_offsets,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    to_binary_array,
    to_list_array,
)
from loanmart.llm.documents import doc_id, sanitized_text
from loanmart.llm.round_robin import WeightedRoundRobin
from loanmart.llm.running_totals import hashed_fraction, with_exclusive_running_total
from loanmart.llm.tasks import Columns, map_group_batches, map_partitions, map_slices
from loanmart.llm.tokenization import ID_TYPE, SharedTokenizer
from loanmart.operators.unions import union_all
from loanmart.runtime import materialize

WINDOW_TOKENS = 2048

# Turns per window in the shared queue. A source deviates from its share by about one turn.
_TURNS_PER_WINDOW = 8

_QUEUED_SCHEMA = (
    "doc_id long, source string, part int, before long, doc_tokens long, ids binary"
)
_PIECE_SCHEMA = (
    "doc_id long, source string, start long, length long, doc_tokens long, "
    "sequence_id long, offset long, ids binary"
)
_WINDOW_SCHEMA = "sequence_id long, n_tokens long, doc_ids array<long>, offsets array<long>, ids binary"


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    window: int = WINDOW_TOKENS,
    shares: Mapping[str, float] | None = None,
    most_queues: int = 64,
) -> DataFrame:
    """Split documents (`doc_id`, `text`, `source`) into pieces and assign each to a window.

    A document is encoded as its token ids followed by `end_id`, so a null or empty text yields one
    token. Every row is packed, including duplicates and null ids, in read order within its source.
    When a source is exhausted, its share is redistributed to the rest. Other columns are ignored.

    Args:
        tokenizer: path to a `tokenizers` JSON file.
        shares: target fraction of each window, by source. Unlisted sources split the remainder in
            proportion to their token counts, so by default no source is exhausted early.
        most_queues: how many of the largest sources by token count get a dedicated queue, besides
            those in `shares`. The rest, including the null source, are interleaved proportionally
            in one shared queue.

    Returns:
        One row per piece: `doc_id`, `source`, `start` within the document, `length`, the document's
        `doc_tokens`, `sequence_id`, `offset` within the sequence, and `ids` as little-endian 32-bit
        integers.
    """
    shares = dict(shares or {})
    if any(share <= 0 for share in shares.values()):
        raise ValueError(
            "shares must be positive; filter out the sources that aren't wanted"
        )
    rows = docs.select(doc_id(), col("source").cast("string"), sanitized_text())
    tokenize = partial(
        _tokenize_partition, SharedTokenizer(docs.sparkSession, tokenizer, end_id)
    )
    tokenized = materialize(map_partitions(rows, tokenize, _QUEUED_SCHEMA))

    partition_stats = tokenized.groupBy("part", "source").agg(
        F.sum("doc_tokens").alias("part_tokens")
    )
    token_sum = F.sum("part_tokens")
    by_source = Window.partitionBy("source")
    partition_offset = token_sum.over(by_source.orderBy("part")) - col("part_tokens")
    totals = {
        "part_start": partition_offset,
        "source_tokens": token_sum.over(by_source),
    }
    partition_stats = materialize(partition_stats.withColumns(totals))
    sources = list(
        dict.fromkeys([*shares, *_get_largest_sources(partition_stats, most_queues)])
    )
    partition_stats = partition_stats.withColumn("queue", _queue_index(sources))
    queue_sizes = np.zeros(len(sources) + 1, np.int64)
    needs_interleaving = False
    for queue, size, max_source_tokens in (
        partition_stats.groupBy("queue")
        .agg(token_sum, F.max("source_tokens"))
        .collect()
    ):
        queue_sizes[queue] = size
        needs_interleaving |= max_source_tokens < size

    # Wrapping the join key in a struct makes the join null-safe.
    join_key = struct("part", "source")
    with_offsets = tokenized.withColumn("key", join_key).join(
        partition_stats.withColumn("key", join_key).drop("part", "source"), "key"
    )
    source_offset = (col("part_start") + col("before")).alias("first")
    with_offsets = with_offsets.select(
        "doc_id", "source", "source_tokens", "queue", source_offset, "doc_tokens", "ids"
    )
    full_range = struct(col("first").alias("start"), col("doc_tokens").alias("length"))
    with_ranges = with_offsets.withColumn("stretches", array(full_range))
    if needs_interleaving:
        in_shared_queue = col("queue") == len(sources)
        num_turns = _TURNS_PER_WINDOW * int(queue_sizes.sum()) // window + 1
        interleaved = _interleave_sources(
            with_offsets.filter(in_shared_queue), num_turns
        )
        with_ranges = union_all(
            [
                with_ranges.filter(~in_shared_queue),
                interleaved.select(with_ranges.columns),
            ]
        )
    order = WeightedRoundRobin(
        queue_sizes, _compute_queue_weights(queue_sizes, list(shares.values())), window
    )
    return map_slices(
        with_ranges, "ids", partial(_split_into_pieces, order, window), _PIECE_SCHEMA
    )


def assemble_windows(
    pieces: DataFrame, pad_id: int, window: int = WINDOW_TOKENS
) -> DataFrame:
    """Assemble `pack_documents` pieces into one row per `sequence_id`, padding `ids` to `window`.

    `n_tokens` counts the non-padding tokens. `doc_ids` and `offsets` give each piece's document and
    start position, which are needed to build an attention mask.
    """
    rows = pieces.select("sequence_id", "offset", "doc_id", "ids")
    assemble_batch = partial(_assemble_window_batch, pad_id, window)
    return map_group_batches(
        rows, ["sequence_id"], assemble_batch, _WINDOW_SCHEMA, order=["offset"]
    )


def _get_largest_sources(partition_stats: DataFrame, limit: int) -> list[str]:
    source_sizes = (
        partition_stats.filter(col("source").isNotNull())
        .select("source", "source_tokens")
        .distinct()
    )
    largest = source_sizes.orderBy(desc("source_tokens"), "source").limit(limit)
    return [row.source for row in largest.collect()]


def _interleave_sources(docs: DataFrame, num_turns: int) -> DataFrame:
    """Add `stretches`: each document's token ranges in a queue that interleaves sources evenly.

    Each source is split into about `num_turns` turns of whole tokens, scheduled by their relative
    position in the source. A per-source phase offset keeps small sources from clustering.
    """
    chunks = (
        docs.withColumn("quantum", expr(f"greatest(source_tokens div {num_turns}, 1)"))
        .withColumn("last", expr("first + doc_tokens - 1"))
        .withColumn(
            "turn", explode(expr("sequence(first - first % quantum, last, quantum)"))
        )
        .withColumn(
            "length", expr("least(turn + quantum, last + 1) - greatest(turn, first)")
        )
    )
    phase = hashed_fraction("source") * expr("least(quantum, source_tokens - turn)")
    relative_position = ((col("turn") + phase) / col("source_tokens")).alias("due")
    doc_key = struct("source", "first").alias("document")
    chunks = chunks.select(doc_key, "length", relative_position)
    token_range = struct(col("total_before").alias("start"), "length")
    doc_ranges = (
        with_exclusive_running_total(chunks, col("length"), col("due"), ["document"])
        .groupBy("document")
        .agg(sort_array(collect_list(token_range)).alias("stretches"))
    )
    return docs.select("*", doc_key).join(doc_ranges, "document")


def _queue_index(sources: list[str]) -> Column:
    """Return the source's index in `sources`, or `len(sources)` (the shared queue) if unlisted."""
    position = array_position(lit(sources).cast("array<string>"), col("source"))
    return when(position > 0, position - 1).otherwise(len(sources))


def _compute_queue_weights(
    queue_sizes: np.ndarray, explicit_shares: list[float]
) -> np.ndarray:
    """Give the leading queues their explicit shares and split the remainder by queue size.

    The remainder is always positive, so no queue is starved and every token is packed.
    """
    other_sizes = queue_sizes[len(explicit_shares) :]
    remaining_share = max(1 - sum(explicit_shares), 1e-9)
    return np.concatenate(
        (explicit_shares, remaining_share * other_sizes / max(other_sizes.sum(), 1))
    )


def _tokenize_partition(
    tokenizer: SharedTokenizer, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Tokenize a partition, storing each row's per-source token offset within it as `before`."""
    # Avoid `spark_partition_id`: over an in-memory table the optimizer constant-folds it to zero.
    partition_id = TaskContext.get().partitionId()
    tokens_by_source: dict[str | None, int] = {}
    for rows, ids, offsets in tokenizer.encode(batches):
        lengths, source_offsets = np.diff(offsets), []
        for source, length in zip(rows["source"].to_pylist(), lengths.tolist()):
            source_offsets.append(tokens_by_source.get(source, 0))
            tokens_by_source[source] = source_offsets[-1] + length
        yield {name: rows[name] for name in ("doc_id", "source")} | {
            "part": [partition_id] * len(rows),
            "before": source_offsets,
            "doc_tokens": lengths,
            "ids": to_binary_array(ids, offsets),
        }


def _split_into_pieces(
    order: WeightedRoundRobin, window: int, rows: pa.RecordBatch
) -> Columns:
    ids, doc_offsets = from_binary_array(rows["ids"], ID_TYPE)
    ranges = rows["stretches"].flatten()
    range_starts, range_lengths = (
        ranges.field(name).to_numpy() for name in ("start", "length")
    )
    range_to_doc = offsets_to_parent_indices(
        lengths_to_offsets(rows["stretches"].value_lengths().to_numpy())
    )
    queues = rows["queue"].to_numpy()[range_to_doc]
    range_idx, turn_starts, turn_lengths, stream_offsets = order.turns(
        queues, range_starts, range_starts + range_lengths
    )
    doc_idx = range_to_doc[range_idx]
    offsets_in_doc = (
        turn_starts
        - range_starts[range_idx]
        + lengths_to_offsets(range_lengths)[range_idx]
        - doc_offsets[doc_idx]
    )

    # A turn that crosses a window boundary is split into one piece per window.
    window_counts = (
        (stream_offsets + turn_lengths - 1) // window - stream_offsets // window + 1
    )
    turn_idx = offsets_to_parent_indices(lengths_to_offsets(window_counts))
    sequence_ids = concat_ranges(stream_offsets // window, window_counts)
    piece_starts = np.maximum(stream_offsets[turn_idx], sequence_ids * window)
    piece_lengths = (
        np.minimum(
            (stream_offsets + turn_lengths)[turn_idx], (sequence_ids + 1) * window
        )
        - piece_starts
    )
    return {
        name: rows[name].take(doc_idx[turn_idx])
        for name in ("doc_id", "source", "doc_tokens")
    } | {
        "start": (offsets_in_doc - stream_offsets)[turn_idx] + piece_starts,
        "length": piece_lengths,
        "sequence_id": sequence_ids,
        "offset": piece_starts % window,
        "ids": to_binary_array(ids, lengths_to_offsets(piece_lengths)),
    }


def _assemble_window_batch(pad_id: int, window: int, pieces: pa.RecordBatch) -> Columns:
    ids, piece_offsets = from_binary_array(pieces["ids"], ID_TYPE)
    sequence_offsets = group_offsets(pieces["sequence_id"].to_numpy())
    n_tokens = np.diff(piece_offsets[sequence_offsets])
    padded = np.full((len(n_tokens), window), pad_id, ID_TYPE)
    padded[np.arange(window) < n_tokens[:, None]] = ids
    return {
        "sequence_id": pieces["sequence_id"].take(sequence_offsets[:-1]),
        "n_tokens": n_tokens,
        "doc_ids": to_list_array(pieces["doc_id"], sequence_offsets),
        "offsets": to_list_array(pieces["offset"], sequence_offsets),
        "ids": to_binary_array(
            padded.ravel(), np.arange(len(sequence_offsets)) * window
        ),
    }
