"""Shared helpers for document tables, which have `doc_id`, `text` and any additional columns."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from loanmart.llm.hot_keys import with_key_aggregates
from loanmart.operators.sieve import prefilter_by_keys
from loanmart.runtime import TempTableScope, materialize


def doc_id() -> Column:
    """Return the `doc_id` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def sanitized_text(col_name: str = "text") -> Column:
    """Return the text column, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col_name), lit("")).alias(col_name)


def wrap_rows(rows: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest the input columns in a `row` struct and add `temp_cols` without name collisions."""
    aliased_cols = (column.alias(name) for name, column in temp_cols.items())
    return rows.select(struct("*").alias("row"), *aliased_cols)


def unwrap_rows(rows: DataFrame, **result_cols: Column) -> DataFrame:
    """Flatten the `row` struct from `wrap_rows`, adding or overwriting `result_cols`."""
    row = col("row")
    for name, column in result_cols.items():
        row = row.withField(name, column)
    return rows.select(row.alias("row")).select("row.*")


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one `row` per non-null `doc_id`, keeping the one with the largest text hash."""
    wrapped_df = wrap_rows(docs, doc_id=doc_id(), text_hash=_text_hash()).filter(
        "doc_id IS NOT NULL"
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(desc("text_hash"))
    )
    return (
        wrapped_df.withColumn("place", row_number)
        .filter("place = 1")
        .select("doc_id", "row")
    )


def lookup_texts(docs: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return `doc_id` and `text` for the materialized `ids_df`. May include extra documents."""
    texts_df = prefilter_by_keys(docs.select(doc_id(), "text"), ids_df, "doc_id")
    return deduplicate_by_doc_id(texts_df).select(
        "doc_id", sanitized_text("row.text").alias("text")
    )


@dataclass(frozen=True)
class ExactDuplicateGroups:
    """Groups of exact duplicates, so that expensive processing runs only once per group.

    Attributes:
        members: each document's `doc_id`, `summary` and `original_id`. The `original_id` is the
            canonical (smallest) id with the same fingerprint, and may be the document's own.
        originals: the `doc_id` and full profile of each canonical document.
    """

    members: DataFrame
    originals: DataFrame


def group_exact_duplicates(
    docs: DataFrame, profile: Column, summary: Column
) -> ExactDuplicateGroups:
    """Profile every document once, and group the documents by the profile's `fingerprint`.

    Duplicate ids are resolved as in `deduplicate_by_doc_id`, but without shuffling the text.

    Args:
        profile: a struct column computed from `docs`.
        summary: an expression over the profile's fields to retain for every member.
    """
    valid_docs = docs.filter(col("doc_id").isNotNull())
    profiled_docs = valid_docs.select(
        doc_id(), _text_hash().alias("text_hash"), profile.alias("profile")
    )
    max_hash_row = F.max(
        struct("text_hash", "fingerprint", summary.alias("summary"))
    ).alias("chosen")
    aggregates = {"original_id": F.min("doc_id")}
    with TempTableScope() as scope:
        profiles = materialize(profiled_docs.select("doc_id", "text_hash", "profile.*"))
        deduped_df = materialize(
            profiles.groupBy("doc_id").agg(max_hash_row).select("doc_id", "chosen.*")
        )
        members = scope.keep(
            materialize(with_key_aggregates(deduped_df, "fingerprint", aggregates))
        )

        join_keys = ["doc_id", "text_hash"]
        canonical_keys = members.filter("doc_id = original_id").select(*join_keys)
        canonical_profiles = profiles.join(
            canonical_keys, join_keys, "left_semi"
        ).dropDuplicates(join_keys)
        return ExactDuplicateGroups(
            members.select("doc_id", "summary", "original_id"),
            scope.keep(
                materialize(canonical_profiles.drop("text_hash", "fingerprint"))
            ),
        )


def _text_hash() -> Column:
    return xxhash64(coalesce("text", lit("")))
