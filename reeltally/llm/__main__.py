"""Run a corpus operator on a dataset directory and write the result to a new directory.

python -m reeltally.llm JOB DATA_DIR OUTPUT_DIR
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from reeltally.llm import queries
from reeltally.llm.tables import read_corpus_table
from reeltally.llm.token_shards import write_token_shards
from reeltally.llm.warc import write_warc

# Jobs that export a table in a job-specific file format.
FILE_JOBS = {
    "archive": ("pages", write_warc),
    "shards": ("documents", write_token_shards),
}

# Jobs that return one row per document, written as Parquet.
TABLE_JOBS = {
    "quality": queries.quality_scores,
    "repetition": queries.repetition_verdicts,
    "languages": queries.predicted_languages,
    "near-duplicates": queries.near_duplicate_classes,
    "contamination": queries.benchmark_contamination,
    "secrets": queries.secret_findings,
    "token-counts": queries.document_token_counts,
    "pieces": queries.encoded_documents,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a corpus operator on a dataset directory."""
    parser = argparse.ArgumentParser(prog="reeltally.llm", description=main.__doc__)
    parser.add_argument("job", choices=[*FILE_JOBS, *TABLE_JOBS])
    parser.add_argument(
        "data_dir", help="folder with the Parquet tables that the job reads"
    )
    parser.add_argument("output_dir", help="new folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.config("spark.ui.enabled", "false").getOrCreate()
    if args.job in FILE_JOBS:
        table, write = FILE_JOBS[args.job]
        write(read_corpus_table(spark, args.data_dir, table), args.output_dir)
    else:
        TABLE_JOBS[args.job](spark, args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
