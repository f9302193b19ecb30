"""Prefilter a large table before joining it to a much smaller incoming batch.

Joining a daily batch to years of history would shuffle every stored row. A Bloom filter on the
batch's keys drops nearly all of them at scan time instead. Spark only injects its own runtime Bloom
filter for inputs of a few megabytes. Beyond about ten million keys the false positive rate keeps
rising; `loanmart.sources.key_index` handles batches of any size.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from loanmart.operators.sizes import input_bytes, is_broadcastable

# Cap the filter at this many 64-bit words, regardless of batch size, so it can be broadcast.
_BLOOM_FILTER_WORDS = 2**21

# Each key sets four bits in one word, each selected by the six hash bits at one of these offsets.
_HASH_SHIFTS = (32, 40, 48, 56)

# Prefiltering only pays off if the table is at least this many times the size of the batch.
_MIN_SIZE_RATIO = 3


def prefilter_by_keys(stored_df: DataFrame, batch_df: DataFrame, key: str) -> DataFrame:
    """Return all stored rows whose key is in the batch, possibly with false positives.

    This reads the batch's keys again, so pass a scan or a similarly cheap DataFrame.
    """
    return split_by_key_filter(stored_df, batch_df, key)[0]


def split_by_key_filter(
    stored_df: DataFrame, batch_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split stored rows into possible matches (see `prefilter_by_keys`) and definite misses."""
    if is_broadcastable(stored_df) or input_bytes(
        batch_df
    ) * _MIN_SIZE_RATIO > input_bytes(stored_df):
        return stored_df, stored_df.filter(lit(False))
    key_hash = xxhash64(key)
    word_index = pmod(key_hash, lit(_BLOOM_FILTER_WORDS))
    mask = reduce(
        Column.bitwiseOR,
        (_bit_mask(shiftright(key_hash, shift)) for shift in _HASH_SHIFTS),
    )
    bloom_filter = batch_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        mask.bitwiseAND(col("_bits")) == mask
    )
    return tuple(
        stored_df.join(broadcast(bloom_filter), might_contain, how)
        for how in ("left_semi", "left_anti")
    )


def _bit_mask(hash_value: Column) -> Column:
    return call_function(
        "shiftleft", lit(1).cast("long"), hash_value.bitwiseAND(63).cast("int")
    )
