"""Tests that each pipeline stage is applied and only documents passing all stages are packed."""

from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from wharfline.storage import staged

# Synthetic test data, including the email address.
CLEAN_DOCUMENTS = [
    (n, generate_text(300, n, lang), lang) for n, lang in enumerate(["aa", "bb"] * 20)
]
ROWS = [
    *CLEAN_DOCUMENTS,
    CLEAN_DOCUMENTS[5],
    (100, generate_text(300, 100).replace(" ", "### "), "aa"),
    (101, " ".join(map(str, range(60))), "no language"),
    (102, CLEAN_DOCUMENTS[0][1], "aa"),
    (103, CLEAN_DOCUMENTS[1][1] + " more", None),
    (104, f"{generate_text(900, 104)} ann@example.org", "aa"),
    (None, generate_text(80, 105), None),
    *((200 + n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)),
]


def table(spark, rows):
    return documents(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")


def test_each_stage_filters_or_transforms_expected_documents(spark, tmp_path):
    docs_df, remaining_ids = table(spark, ROWS), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = staged(stage(spark, docs_df, str(tmp_path)))
        assert docs_df.dtypes == table(spark, []).dtypes
        rows = docs_df.collect()
        assert {row.doc_id for row in rows} >= {None, *range(40)}
        remaining_ids.append(
            sorted(row.doc_id for row in rows if (row.doc_id or 0) >= 100)
        )
    assert remaining_ids == [[101, 102, 103, 104], [102, 103, 104], [104], [104]]
    assert len(rows) == 42
    assert all(
        "ann@example" not in row.text and row.n_chars == len(row.text) for row in rows
    )


def test_pipeline_packs_retained_documents(spark, tmp_path, vocabularies):
    table(spark, ROWS).write.parquet(f"{tmp_path}/documents.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).orderBy("piece").collect()
    assert {piece.doc_id for piece in pieces} == {None, *range(40), 104}
    tokenizer = Tokenizer.from_file(str(vocabularies / "byte_bpe_50k.json"))
    text = tokenizer.decode(
        [token_id for piece in pieces if piece.doc_id == 104 for token_id in piece.ids][
            :-1
        ]
    )
    assert (
        text.startswith(generate_text(900, 104))
        and text.endswith(".org")
        and "ann@example" not in text
    )


def test_language_filter_skips_unlabelled_corpus(spark, tmp_path):
    docs_df = table(spark, [(1, generate_text(60, 1), None)])
    assert (
        corpus_pipeline.drop_unclear_languages(spark, docs_df, str(tmp_path)).count()
        == 1
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    table(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert not corpus_pipeline.run(spark, str(tmp_path)).collect()
