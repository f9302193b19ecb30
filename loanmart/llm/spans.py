"""Column expressions for spans: structs with `start` and exclusive `end` code point offsets."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    floor,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    substring,
    transform,
    when,
    zip_with,
)

# Spark locates a code point by scanning from the start of the string. Chunking the text first
# keeps each scan short, so a long text with many spans still takes linear time.
_CHUNK_CHARS = 512


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each span of the text with `replacement`, merging overlapping spans.

    Text without spans is returned unchanged, even if it is null.
    """
    # Starts and ends can be sorted independently: text is kept in the gaps, where a span starts
    # at or after the previous end.
    gap_starts = array_prepend(sort_array(spans["end"]), 0)
    gap_ends = array_append(sort_array(spans["start"]), length(text))

    def join_segments(chunks: Column) -> Column:
        segments = zip_with(
            gap_starts,
            gap_ends,
            lambda start, end: when(
                start <= end, _substring_from_chunks(chunks, start, end)
            ),
        )
        return array_join(segments, replacement)

    # Bind the chunks to a lambda argument so they are computed once instead of once per span.
    chunked = array(regexp_extract_all(text, lit(f"(?s).{{1,{_CHUNK_CHARS}}}+"), 0))
    return when(size(spans) > 0, transform(chunked, join_segments)[0]).otherwise(text)


def _substring_from_chunks(chunks: Column, start: Column, end: Column) -> Column:
    first_chunk, last_chunk = (
        floor(pos / _CHUNK_CHARS).cast("int") for pos in (start, end)
    )
    chunk_text = array_join(
        F.slice(chunks, first_chunk + 1, last_chunk - first_chunk + 1), ""
    )
    return substring(chunk_text, start % _CHUNK_CHARS + 1, end - start)
