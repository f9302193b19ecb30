"""From raw documents to packed training windows.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>

The input directory must contain the `documents`, `labels` and `benchmark` tables. Each stage reads
the previous stage's output, and all but the last preserve the `documents` schema. Null and empty
texts pass every filter and are packed as a single end token. The near-duplicate stage also
deduplicates by id; rows with a null id skip only that stage. Empty input produces no windows.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from loanmart.llm.decontamination import decontaminate
from loanmart.llm.near_duplicates import drop_near_duplicates
from loanmart.llm.packing import assemble_windows, pack_documents
from loanmart.llm.reports import is_held_out, read_table
from loanmart.llm.secret_scan import redact_secrets
from loanmart.llm.tokenization import default_tokenizer
from loanmart.llm.toxicity import drop_toxic, train_toxicity
from loanmart.runtime import TempTableScope, build_session, materialize

PAD_ID = 0
END_ID = 1


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as toxic, holding out 20% of the labels for evaluation."""
    train_labels = read_table(spark, sf_dir, "labels").filter(~is_held_out())
    return drop_toxic(docs, train_toxicity(docs, train_labels))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the first."""
    return drop_near_duplicates(docs)


def without_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages and drop documents that are mostly benchmark text."""
    return _refresh_char_count(
        decontaminate(docs, read_table(spark, sf_dir, "benchmark"))
    )


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact passwords, keys and tokens."""
    return _refresh_char_count(redact_secrets(docs))


def packed_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into 2,048-token windows that each match the corpus source mix."""
    return assemble_windows(pack_documents(docs, default_tokenizer(), END_ID), PAD_ID)


STAGES = [
    ("toxicity", without_toxic_documents),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_passages),
    ("secrets", without_secrets),
    ("packing", packed_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output.

    A stage's temp tables and intermediate input are deleted once its output is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    with TempTableScope() as pipeline_scope:
        for _, stage in STAGES:
            with TempTableScope() as stage_scope:
                result = stage_scope.keep(materialize(stage(spark, docs, sf_dir)))
            pipeline_scope.release(docs)
            docs = result
        return pipeline_scope.keep(docs)


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    """Recompute `n_chars` from the edited text if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn("n_chars", coalesce(length, "n_chars"))


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder that holds documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the packed windows")
    args = parser.parse_args()
    with TempTableScope():
        run(build_session("corpus-pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
