import zlib

import numpy as np
import pytest

from reeltally.llm.kernels.language_filter import LanguageFilter, normalize_letters
from reeltally.llm.languages import identify_languages, train_language_filter
from reeltally.llm.queries import predicted_languages
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    read_dataset_rows,
    generate_text,
    texts_to_ragged,
)
from tests.support import to_multiset

# Ten synthetic languages, enough to need two filter slices. Adjacent alphabets overlap by half.
LETTERS = "abcdefghijklmnopqrstuvwxyzабвгдежз"
ALPHABETS = {f"l{n}": LETTERS[3 * n : 3 * n + 6] for n in range(10)}


def create_labelled_df(spark, rows):
    return create_documents_df(spark, rows, ", lang string")


@pytest.fixture(scope="module")
def model(spark):
    quotation = generate_text(60, 0, ALPHABETS["l0"])
    rows = [
        (0, f"{generate_text(3000, 1, alphabet)} {quotation}", lang)
        for lang, alphabet in ALPHABETS.items()
    ]
    rows += [(1, None, "l1"), (2, "123", "digits"), (3, generate_text(50, 2), None)]
    return train_language_filter(create_labelled_df(spark, rows))


def test_normalize_letters_lowercases_and_strips_non_letters():
    normalized = [
        "".join(map(chr, row))
        for row in normalize_letters(texts_to_ragged(["Ab, 12 É", None, "7 !", "x"]))
    ]
    assert normalized == [" ab é ", " ", " ", " x "]


def test_identifies_language_of_unseen_texts(spark, model):
    assert sorted(model.languages) == sorted(ALPHABETS)
    expected = list(enumerate(list(ALPHABETS) * 5))
    docs_df = create_documents_df(
        spark,
        [(n, generate_text(8, n + 9, ALPHABETS[lang]).upper()) for n, lang in expected],
    )
    assert to_multiset(identify_languages(docs_df, model).drop("score")) == to_multiset(
        expected
    )


def test_prediction_uses_full_text(model):
    text = f"{generate_text(2000, 3, ALPHABETS['l2'])} {generate_text(3000, 4, ALPHABETS['l7'])}"
    assert model(texts_to_ragged([text])).field("lang_pred").to_pylist() == ["l7"]


def test_prediction_corrects_for_saturated_filter_false_positives(model):
    bit = model.languages.index("l2")
    noise = np.random.default_rng(0).random(model.cells.shape[1]) < 0.93
    cells = (model.cells[bit // 8] >> bit % 8 & 1) << 1 | noise
    saturated_model = LanguageFilter.of(["noise", "l2"], model.orders, cells[None])
    mixed_text = f"{generate_text(300, 5, ALPHABETS['l2'])} {generate_text(300, 6, ALPHABETS['l8'])}"
    (prediction,) = saturated_model(texts_to_ragged([mixed_text])).to_pylist()
    assert (
        prediction["lang_pred"] == "l2"
        and prediction["score"] < saturated_model.false_rates[0]
    )


def test_handles_edge_case_rows_and_empty_input(spark, model):
    predictions = identify_languages(
        create_documents_df(spark, EDGE_CASE_ROWS), model
    ).collect()
    for row, (doc_id, text) in zip(predictions, EDGE_CASE_ROWS, strict=True):
        assert row.doc_id == doc_id and 0 <= row.score <= 1
        assert (row.lang_pred != "und") == any(map(str.isalpha, text or ""))
    assert identify_languages(create_documents_df(spark, []), model).isEmpty()


def test_tie_break_prefers_language_with_more_training_data(spark):
    tied_model = train_language_filter(
        create_labelled_df(spark, [(1, "same", "a")] + [(2, "same", "b")] * 2)
    )
    assert tied_model(texts_to_ragged(["same", "other"])).field(
        "lang_pred"
    ).to_pylist() == ["b", "b"]


def test_empty_training_set_predicts_undetermined(spark):
    empty_model = train_language_filter(create_labelled_df(spark, []))
    assert to_multiset(
        identify_languages(create_documents_df(spark, [(1, "text")]), empty_model)
    ) == to_multiset([(1, "und", 0.0)])


def test_held_out_accuracy_on_sample_dataset(spark, medium_dir):
    labels = dict(read_dataset_rows(medium_dir, "documents", "doc_id", "lang"))
    predictions = predicted_languages(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in predictions
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.97
    )
