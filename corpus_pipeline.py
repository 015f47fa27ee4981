"""From raw documents to training tokens: filter, deduplicate, decontaminate, redact and encode.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage takes the Spark session, the previous stage's output, and the dataset directory. All
stages except the last preserve the input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from reeltally.llm.decontamination import drop_contaminated
from reeltally.llm.jaccard import drop_near_duplicates
from reeltally.llm.quality import filter_by_quality_score
from reeltally.llm.queries import fit_quality_model
from reeltally.llm.secret_scan import redact_secrets
from reeltally.llm.sentence_pieces import encode_pieces
from reeltally.llm.tables import read_corpus_table
from reeltally.sources.scratch import Workspace


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the dataset's labelled documents.

    Null text is scored as an empty string. If there are no labels, all documents are kept.
    """
    return filter_by_quality_score(docs, fit_quality_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping each group's lowest ID and all texts with no words."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a passage from the dataset's benchmark. Null texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` for rows with non-null text."""
    n_chars = coalesce(length("text").cast("bigint"), "n_chars")
    return redact_secrets(docs).withColumn("n_chars", n_chars)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece token IDs. Null or empty text yields no tokens."""
    return encode_pieces(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("jaccard_deduplication", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_redaction", redact),
    ("sentencepiece_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on a dataset's documents.

    Each stage's output is materialized as Parquet in shared scratch storage and read by the next,
    so losing an executor only requires recomputing its partitions of a single stage.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_outputs = []
    with Workspace() as workspace:
        for _, stage in STAGES:
            docs = workspace.store(stage(spark, docs, sf_dir))
            workspace.free(*previous_outputs)
            previous_outputs = [docs]
        return workspace.keep(docs)


def main() -> None:
    """Run the pipeline on a dataset directory and write the encoded documents."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output_dir", help="new Parquet folder for the result")
    args = parser.parse_args()
    builder = SparkSession.builder.appName("corpus-pipeline").config(
        "spark.ui.enabled", "false"
    )
    run(builder.getOrCreate(), args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
