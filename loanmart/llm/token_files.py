"""Store a corpus as entropy-coded token ids, and read it back in parallel.

A token store is a directory containing:

    frames/          one Parquet row per rANS frame (see `rans.py`), with its document ids and
                     lengths; Parquet is only a container that lets Spark commit and split files
    manifest.json    the format and the starting token offset of each partition; written last

Writing takes one shuffle to sort the documents, and tokenizes each text once.
"""

import json
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id

from loanmart.llm.arrays import (
    group_offsets,
    lengths_to_offsets,
    to_binary_array,
    to_list_array,
)
from loanmart.llm.documents import doc_id, sanitized_text
from loanmart.llm.rans import (
    ARRAY_TYPES,
    NUM_LANES,
    STEPS_PER_BLOCK,
    Frame,
    decode,
    encode,
)
from loanmart.llm.tasks import Columns, map_partitions
from loanmart.llm.tokenization import SharedTokenizer
from loanmart.sources.folders import Folder

FORMAT = f"rans64-{NUM_LANES}x{STEPS_PER_BLOCK}"
IDS_PER_FRAME = 2**22

_MANIFEST_FILE = "manifest.json"
_FRAME_SCHEMA = (
    "part int, ids_before long, min_doc_id long, max_doc_id long, doc_ids array<long>, "
    "doc_lengths array<long>, n_ids long, "
    + ", ".join(f"{name} binary" for name in ARRAY_TYPES)
)

# Frames are megabytes each, so the writer must check its buffer sizes after every row.
_PARQUET_OPTIONS = {
    "parquet.block.size": str(32 * 2**20),
    "parquet.page.size.row.check.min": "1",
}


def write_token_store(
    docs_df: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int,
    frame_ids: int = IDS_PER_FRAME,
) -> None:
    """Write each row's token ids and `end_id` to a new directory, in ascending `doc_id` order.

    Null or empty text is encoded as just `end_id`. Null document ids sort first, and rows with
    duplicate ids are all written, ordered by text. Other columns are ignored.

    Args:
        tokenizer: the path to a `tokenizers` JSON file.
        frame_ids: the approximate maximum number of token ids per frame, which share a frequency
            table. Documents are never split across frames.
    """
    spark = docs_df.sparkSession
    folder = Folder(spark, path)
    frames_path = (folder / "frames").path
    sorted_df = (
        docs_df.select(doc_id(), sanitized_text())
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .withColumn("part", spark_partition_id())
    )
    encode_partition = partial(
        _encode_part, SharedTokenizer(spark, tokenizer, end_id), frame_ids
    )
    map_partitions(sorted_df, encode_partition, _FRAME_SCHEMA).write.options(
        **_PARQUET_OPTIONS
    ).parquet(frames_path)

    part_sizes = dict(
        sorted(spark.read.parquet(frames_path).groupBy("part").sum("n_ids").collect())
    )
    part_starts = dict(zip(part_sizes, accumulate(part_sizes.values(), initial=0)))
    metadata = {"format": FORMAT, "end_id": end_id, "n_ids": sum(part_sizes.values())}
    folder.write_note(
        _MANIFEST_FILE, json.dumps(metadata | {"part_starts": part_starts})
    )


def read_token_store(
    spark: SparkSession, path: str, between: tuple[int, int] | None = None
) -> DataFrame:
    """Read each document's `doc_id`, `start` (its global token offset), `n_tokens` and `ids`.

    `ids` holds little-endian unsigned 32-bit integers. A corrupt block fails the job.

    Args:
        between: the inclusive `doc_id` range to read. Only blocks in that range are decoded.
    """
    folder = Folder(spark, path)
    manifest = json.loads(folder.read_note(_MANIFEST_FILE) or "{}")
    if manifest.get("format") != FORMAT:
        raise ValueError(f"{path} holds no finished token store of format {FORMAT}")
    df = spark.read.schema(_FRAME_SCHEMA).parquet((folder / "frames").path)
    if between:
        min_id, max_id = between
        df = df.filter((col("max_doc_id") >= min_id) & (col("min_doc_id") <= max_id))
    decode_partition = partial(_decode_frames, manifest["part_starts"], between)
    return map_partitions(
        df, decode_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _encode_part(
    tokenizer: SharedTokenizer, frame_ids: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    frame_offset = 0
    for batch, ids, offsets in tokenizer.encode(batches):
        for start, end in pairwise(group_offsets(offsets[:-1] // frame_ids)):
            frame = encode(ids[offsets[start] : offsets[end]])
            doc_ids = batch["doc_id"][start:end]
            list_offsets = np.array([0, end - start])
            yield {name: [value] for name, value in frame.to_fields().items()} | {
                "part": batch["part"][:1],
                "ids_before": [frame_offset],
                "min_doc_id": [pc.min(doc_ids).as_py()],
                "max_doc_id": [pc.max(doc_ids).as_py()],
                "doc_ids": to_list_array(doc_ids, list_offsets),
                "doc_lengths": to_list_array(
                    np.diff(offsets[start : end + 1]), list_offsets
                ),
            }
            frame_offset += frame.n_ids


def _decode_frames(
    part_starts: dict[str, int],
    between: tuple[int, int] | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    for batch in batches:
        for row in batch.to_struct_array():
            fields = row.as_py()
            start, end = _find_document_range(row["doc_ids"].values, between)
            offsets = lengths_to_offsets(fields["doc_lengths"])[start : end + 1]
            ids = decode(Frame.from_fields(fields), offsets[0], offsets[-1])
            yield {
                "doc_id": fields["doc_ids"][start:end],
                "start": part_starts[str(fields["part"])]
                + fields["ids_before"]
                + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_binary_array(ids, offsets - offsets[0]),
            }


def _find_document_range(
    doc_ids: pa.Array, between: tuple[int, int] | None
) -> tuple[int, int]:
    if between is None:
        return 0, len(doc_ids)
    non_null_ids = doc_ids.drop_null().to_numpy()
    start = np.searchsorted(non_null_ids, between[0])
    end = np.searchsorted(non_null_ids, between[1], "right")
    return doc_ids.null_count + start, doc_ids.null_count + max(start, end)
