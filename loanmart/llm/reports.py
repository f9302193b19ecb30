"""Run each operator on a directory of Parquet tables and return a compact, auditable report.

The directory must contain `documents` and, for some reports, `benchmark`, `labels` or `embeddings`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from loanmart.llm.decontamination import find_benchmark_overlap
from loanmart.llm.minhash import SimilarityConfig
from loanmart.llm.near_duplicates import find_near_duplicate_groups
from loanmart.llm.neighbours import find_nearest_neighbours
from loanmart.llm.packing import pack_documents
from loanmart.llm.personal_data import PATTERN_KINDS, find_personal_data, train_tagger
from loanmart.llm.repeated_passages import repeated_passages
from loanmart.llm.secret_scan import BASE_RULES, find_secrets
from loanmart.llm.token_files import read_token_store, write_token_store
from loanmart.llm.tokenization import default_tokenizer
from loanmart.llm.toxicity import THRESHOLD, score_toxicity, train_toxicity
from loanmart.runtime import new_work_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether `doc_id` is in the 20% of documents held out for evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and summarize matched items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_benchmark_overlap(
        docs, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def personal_data_report(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Report all PII spans per document, with counts and a digest of the pattern matches."""
    findings = find_personal_data(docs.select("doc_id", "text"), train_tagger(labelled))
    spans = col("personal_data")
    base_spans = F.filter(spans, lambda span: span["by_pattern"])
    return findings.select(
        "doc_id", *_summarize_spans(spans, base_spans, PATTERN_KINDS)
    )


def secrets_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all secret spans per document, with counts and a digest of the base rule matches."""
    findings = find_secrets(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    kinds = [rule.kind for rule in BASE_RULES]
    base_spans = F.filter("secrets", lambda span: span["kind"].isin(kinds))
    return findings.select(
        "doc_id", *_summarize_spans(col("secrets"), base_spans, kinds)
    )


def repeated_passages_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report passages of 50 or more words with an exact or near match in an earlier document."""
    return repeated_passages(read_table(spark, data_dir, "documents"))


def token_store_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a token store to the work directory and report each document's offset and checksum."""
    store_path = new_work_path(spark, "token-store")
    write_token_store(
        read_table(spark, data_dir, "documents"),
        store_path,
        default_tokenizer(),
        end_id=2,
    )
    stored_docs = read_token_store(spark, store_path)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity score from a model trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def near_duplicates_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate group, at an 80% word-bigram similarity threshold."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(docs, SimilarityConfig(shingle_words=2))


def packing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each piece's position and checksum, mixing all sources in every 2,048-token window."""
    pieces = pack_documents(
        read_table(spark, data_dir, "documents"), default_tokenizer(), end_id=1
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def neighbours_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the five nearest neighbours among all embeddings for each id divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings.filter(col("vec_id") % 50 == 0), embeddings, k=5
    )


def _summarize_spans(
    spans: Column, base_spans: Column, kinds: Sequence[str]
) -> list[Column]:
    def count_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def format_spans(span_array: Column) -> Column:
        formatted = transform(
            span_array, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    counts = [count_spans(kind).alias(f"n_{kind}") for kind in kinds]
    return [
        *counts,
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]
