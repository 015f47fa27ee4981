import pytest

import corpus_pipeline
from reeltally.llm.sentence_pieces import decode_pieces
from reeltally.sources.scratch import materialize
from tests.llm.support import EDGE_CASE_ROWS, create_documents_df, read_dataset_rows
from tests.llm.test_jaccard import brute_force_links
from tests.llm.test_secret_scan import backtracking_scan


def test_output_is_filtered_deduplicated_decontaminated_and_redacted(spark, medium_dir):
    texts = dict(decode_pieces(corpus_pipeline.run(spark, medium_dir)).collect())
    labels = read_dataset_rows(medium_dir, "labels", "doc_id", "quality")
    high_quality_ids, low_quality_ids = (
        {doc_id for doc_id, quality in labels if quality == label} for label in (1, 0)
    )
    assert len(high_quality_ids & texts.keys()) > 0.8 * len(high_quality_ids)
    assert len(low_quality_ids & texts.keys()) < 0.05 * len(low_quality_ids)
    assert not brute_force_links(list(texts.values()))
    for (benchmark_text,) in read_dataset_rows(medium_dir, "benchmark", "text"):
        assert not any(benchmark_text in text for text in texts.values())
    assert not any(map(backtracking_scan, texts.values()))
    assert any("[REDACTED]" in text for text in texts.values())


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_every_stage_handles_edge_case_rows_and_empty_input(spark, small_dir, rows):
    extra_columns = ", lang string, source string, n_chars bigint"
    docs_df = create_documents_df(
        spark, [(*row, None, None, None) for row in rows], extra_columns
    )
    *filters, (_, tokenize) = corpus_pipeline.STAGES
    for _, stage in filters:
        filtered_df = materialize(stage(spark, docs_df, small_dir))
        assert filtered_df.dtypes == docs_df.dtypes
        assert len(rows) // 2 <= filtered_df.count() <= len(rows)
    assert len(tokenize(spark, docs_df, small_dir).collect()) == len(rows)
