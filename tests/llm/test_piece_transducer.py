"""Tests that the transducer's token IDs match SentencePiece and decode to the original text."""

import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from wharfline.llm.piece_model import PieceModel
from wharfline.llm.piece_transducer import Encoder, decode_pieces, encode_pieces
from wharfline.llm.queries import piece_encodings


@pytest.fixture(scope="module")
def model(vocabularies):
    return PieceModel.read(vocabularies / "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(vocabularies):
    return SentencePieceProcessor(model_file=str(vocabularies / "piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def encoder(model):
    return Encoder(model)


def write_unigram_model(output_dir, pieces, normalizer_proto=b""):
    """Write a synthetic unigram model from (text, score, piece type) tuples and return its path."""

    def encode_field(field_number, payload):
        return bytes([8 * field_number + 2, len(payload)]) + payload

    entries = (
        encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 21, score, 24, piece_type),
        )
        for text, score, piece_type in [("<unk>", 0, 2), *pieces]
    )
    (output_dir / "made_up.model").write_bytes(b"".join(entries) + normalizer_proto)
    return str(output_dir / "made_up.model")


def test_sample_document_encodings_match_sentencepiece(
    spark, sample_dir, sample_documents, library
):
    rows = piece_encodings(spark, sample_dir).collect()
    expected = {row["doc_id"]: library.encode(row["text"]) for row in sample_documents}
    assert {row.doc_id: row.ids for row in rows} == expected
    assert all(row.round_trip and row.n_tokens == len(row.ids) for row in rows)


def test_edge_case_and_duplicate_texts_round_trip(spark, model, library):
    docs_df = documents(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2])
    encoded_df = docs_df.select("text", encode_pieces("text", model).alias("ids"))
    actual = encoded_df.withColumn("back", decode_pieces("ids", model)).collect()
    assert len(actual) == 2 * len(EDGE_CASE_TEXTS)
    for text, token_ids, decoded_text in actual:
        assert token_ids == (None if text is None else library.encode(text))
        assert decoded_text == text


@settings(deadline=None, max_examples=60)
@given(st.lists(st.text("ab .\n=-eto") | st.text(), min_size=1))
def test_arbitrary_text_encodings_match_sentencepiece(encoder, library, texts):
    assert encoder.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_decodes_special_and_invalid_token_ids(spark, model):
    rows = [([1, 272, 2],), ([],), (None,), ([-1, 272, None],), ([3 + 0xFF],)]
    decoded_df = spark.createDataFrame(rows, "ids array<int>").select(
        decode_pieces("ids", model)
    )
    assert [text for (text,) in decoded_df.collect()] == [
        "the",
        "",
        None,
        " ⁇  the ⁇ ",
        "�",
    ]


def test_empty_input_returns_no_rows(spark, model):
    assert not documents(spark, []).select(encode_pieces("text", model)).collect()


def test_unigram_model_with_normalizer_selects_highest_scoring_segmentation(tmp_path):
    scores = {
        "▁": -2,
        "a": -3,
        "b": -3.1,
        "c": -3.3,
        "ab": -2.5,
        "bc": -1.2,
        "▁abc": -9,
        "fi": -1,
    }
    normalizer_proto = SentencePieceNormalizer(
        rule_name="nmt_nfkc"
    ).serialized_model_proto()
    model_path = write_unigram_model(
        tmp_path,
        [(*piece, 1) for piece in {**scores, "á": -4}.items()],
        normalizer_proto,
    )
    texts = [
        "abc",
        "  ａｂ\t c  ",
        "ﬁ a\N{COMBINING ACUTE ACCENT}",
        "a??? ?b",
        " ",
        "\x01",
    ]
    actual = Encoder(PieceModel.read(model_path)).encode(pa.array(texts)).to_pylist()
    assert actual == SentencePieceProcessor(model_file=model_path).encode(texts)
    assert actual[0] == [1, 2, 6]


def test_rejects_model_with_user_defined_pieces(tmp_path):
    with pytest.raises(ValueError, match="user-defined"):
        PieceModel.read(write_unigram_model(tmp_path, [("<tag>", 0, 4)]))
