import pytest
from pyspark.errors import AnalysisException

from reeltally.llm.__main__ import main
from reeltally.llm.warc import read_warc
from tests.llm.support import read_dataset_rows
from tests.support import to_multiset


def test_table_job_writes_one_row_per_document_and_does_not_overwrite(
    spark, small_dir, tmp_path
):
    output = str(tmp_path / "verdicts")
    main(["repetition", small_dir, output])
    with pytest.raises(AnalysisException, match="already exists"):
        main(["token-counts", small_dir, output])
    actual = spark.read.parquet(output).where("kept is not null").select("doc_id")
    assert to_multiset(actual) == to_multiset(
        read_dataset_rows(small_dir, "documents", "doc_id")
    )


def test_file_job_writes_readable_warc_files(spark, small_dir, tmp_path):
    main(["archive", small_dir, str(tmp_path)])
    actual = read_warc(spark, str(tmp_path)).select("page_id")
    assert to_multiset(actual) == to_multiset(
        read_dataset_rows(small_dir, "pages", "page_id")
    )
