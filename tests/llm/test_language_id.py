"""Tests for language identification on held-out texts and rejection of low-confidence predictions."""

import zlib

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_same_rows
from wharfline.llm.language_id import (
    identify_languages,
    filter_identified_languages,
    train_dictionaries,
)
from wharfline.llm.queries import predict_document_languages

LABELLED_DOCUMENTS = [
    (n, generate_text(300, n, lang), lang)
    for n, lang in enumerate(["bb", "aa"] * 20 + ["bb"])
]


@pytest.fixture(scope="module")
def dictionaries(spark):
    return train_dictionaries(documents(spark, LABELLED_DOCUMENTS))


def test_predicts_language_of_held_out_documents(spark, sample_dir, sample_documents):
    labels = {row["doc_id"]: row["lang"] for row in sample_documents}
    predictions = predict_document_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    assert all(0 <= row.score <= 1 for row in predictions)
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_training_ignores_duplicate_and_invalid_rows(spark, dictionaries):
    invalid_rows = [
        (None, None, "xx"),
        (None, "123", "xx"),
        (None, generate_text(99, 1, "cc"), None),
    ]
    docs_df = documents(
        spark,
        [*LABELLED_DOCUMENTS, *LABELLED_DOCUMENTS[:1] * 30, *invalid_rows],
        partitions=5,
    )
    assert train_dictionaries(docs_df) == dictionaries


def test_training_respects_sample_limits(spark):
    capped_dictionaries = train_dictionaries(
        documents(spark, LABELLED_DOCUMENTS), 4, 1000, max_languages=1
    )
    assert {lang: len(content) for lang, content in capped_dictionaries.items()} == {
        "bb": 1000
    }


def test_accepts_only_confident_predictions(spark, dictionaries):
    cases = [
        (generate_text(40, 99, "aa"), "aa", False),
        (generate_text(40, 99, "aa").upper(), "aa", False),
        (
            generate_text(2000, 98, "bb") + " " + generate_text(60_000, 99, "aa"),
            "aa",
            False,
        ),
        ("q", "bb", True),
        ("12 + 34", "und", True),
        ("", "und", True),
        (None, "und", True),
    ] * 2
    docs_df = documents(
        spark, [(n, text, "wrong") for n, (text, _, _) in enumerate(cases)]
    )
    predictions_df = identify_languages(docs_df, dictionaries).drop("score")
    assert_same_rows(predictions_df, [(n, *case[1:]) for n, case in enumerate(cases)])
    expected = (row for row in docs_df.collect() if not cases[row.doc_id][2])
    assert_same_rows(filter_identified_languages(docs_df, dictionaries), expected)


def test_rejects_unseen_script(spark, dictionaries):
    docs_df = documents(
        spark, [(1, "это совсем другой язык, которого нет ни в одном словаре")]
    )
    assert identify_languages(docs_df, dictionaries).first().rejected
    assert identify_languages(docs_df, {"aa": dictionaries["aa"]}).first().rejected


def test_trains_and_predicts_on_edge_case_texts(spark):
    docs_df = documents(
        spark, [(None, text, f"l{n}") for n, text in enumerate(EDGE_CASE_TEXTS)]
    )
    predictions = identify_languages(docs_df, train_dictionaries(docs_df)).collect()
    assert (
        len(predictions) == len(EDGE_CASE_TEXTS)
        and sum(row.lang_pred == "und" for row in predictions) == 4
    )


def test_handles_empty_input_and_empty_dictionaries(spark, dictionaries):
    assert train_dictionaries(documents(spark, [])) == {}
    assert not identify_languages(documents(spark, []), dictionaries).collect()
    assert_same_rows(
        identify_languages(documents(spark, [(1, "a")]), {}), [(1, "und", 0.0, True)]
    )
