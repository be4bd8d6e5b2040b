"""Tests that token files store the reference tokenizer's IDs in order, with a compact index."""

import math
import shutil

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.corpus import EDGE_CASE_TEXTS, checksum, documents, generate_text
from tests.support import assert_same_rows
from wharfline.llm import batches, wordwise
from wharfline.llm.elias_fano import EliasFano
from wharfline.llm.queries import token_file_contents
from wharfline.llm.token_files import TokenShard, read_token_files, write_token_files
from wharfline.llm.tokenizing import DocumentEncoder


@pytest.fixture(scope="module")
def library(vocabularies):
    return Tokenizer.from_file(str(vocabularies / "word_bpe_49k.json"))


@pytest.fixture
def encoder(vocabularies):
    return DocumentEncoder(vocabularies / "word_bpe_49k.json", end_id=2)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request, vocabularies):
    vocab_path = str(vocabularies / request.param)
    return DocumentEncoder(vocab_path, end_id=2), Tokenizer.from_file(vocab_path)


def ids_of(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def assert_same_encoding(encoder, tokenizer, texts):
    batch = pa.record_batch(
        {"doc_id": range(len(texts)), "text": pa.array(texts, pa.string())}
    )
    runs = (
        np.split(run.ids, np.cumsum(run.lengths)[:-1])
        for run in encoder.encode([batch])
    )
    assert [ids.tolist() for run in runs for ids in run] == [
        ids_of(tokenizer, t) for t in texts
    ]


@settings(deadline=None)
@given(st.lists(st.text("a'sé1.,!  \n\t\xa0\x85") | st.text(), min_size=1))
def test_per_word_encoding_matches_reference_tokenizer(both, texts):
    assert_same_encoding(*both, texts)


def test_edge_case_texts_match_reference_after_cache_eviction(both, monkeypatch):
    monkeypatch.setattr(wordwise, "REMEMBERED_BYTES", 40)
    monkeypatch.setattr(batches, "SLICE_BYTES", 30)
    assert_same_encoding(*both, EDGE_CASE_TEXTS)


def test_context_dependent_tokenizer_encodes_full_texts(vocabularies, tmp_path):
    tokenizer = Tokenizer.from_file(str(vocabularies / "byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(f"{tmp_path}/prefixed.json")
    assert_same_encoding(
        DocumentEncoder(f"{tmp_path}/prefixed.json", 2), tokenizer, ["one\ntwo 3"]
    )


@given(
    st.lists(st.integers(0, 40) | st.integers(0, 2**64 - 1), max_size=900).map(sorted)
)
def test_elias_fano_round_trip(values):
    encoded = EliasFano.from_bytes(
        EliasFano.encode(np.array(values, np.uint64)).to_bytes()
    )
    assert encoded.take(np.arange(len(values))[::-1]).tolist() == values[::-1]


@pytest.mark.parametrize("mean_length", [1, 3, 1000])
def test_elias_fano_size_is_near_optimal(mean_length):
    offsets = np.cumsum(np.random.default_rng(1).geometric(1 / mean_length, 50_000))
    encoded = EliasFano.encode(offsets)
    assert 8 * len(encoded.to_bytes()) / len(offsets) < math.log2(mean_length) + 2.2
    assert (encoded.take(np.arange(len(offsets))) == offsets).all()


def test_sample_documents_round_trip_in_order(
    spark, sample_dir, sample_documents, library
):
    expected, start = [], 0
    for row in sorted(sample_documents, key=lambda row: row["doc_id"]):
        ids = ids_of(library, row["text"])
        expected.append((row["doc_id"], start, len(ids), checksum(ids)))
        start += len(ids)
    assert_same_rows(token_file_contents(spark, sample_dir), expected)


def test_writes_all_edge_case_texts_and_doc_ids(spark, tmp_path, encoder, library):
    rows = [(None, "no id")] * 2 + [(-(2**63), "first"), *enumerate(EDGE_CASE_TEXTS)]
    rows += [(99, "twice")] * 2 + [(2**63 - 1, "last")]
    write_token_files(documents(spark, rows), str(tmp_path), encoder)
    actual = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    assert [(row.doc_id, row.ids) for row in actual] == [
        (n, ids_of(library, t)) for n, t in rows
    ]
    assert [row.start for row in actual[1:]] == [
        row.start + len(row.ids) for row in actual[:-1]
    ]


def test_shard_lookup_by_doc_id(spark, tmp_path, vocabularies, library):
    rows = [(7 * i, generate_text(30, i)) for i in range(400)]
    encoder = DocumentEncoder(vocabularies / "word_bpe_49k.json", end_id=70_000)
    manifest = write_token_files(
        documents(spark, rows), str(tmp_path), encoder, shard_tokens=1000
    )
    assert manifest.count() > 12
    entry = manifest.filter("last_doc_id >= 700").orderBy("start").first()
    with pa.memory_map(f"{tmp_path}/shards/{entry.file}") as file:
        shard = TokenShard(file)
        assert shard.document(700).tolist() == [
            *ids_of(library, rows[100][1])[:-1],
            70_000,
        ]
        with pytest.raises(KeyError):
            shard.document(701)


def test_ignores_orphan_shards_and_rejects_overwrite(spark, tmp_path, encoder):
    documents_df = documents(spark, [(1, "one")])
    (entry,) = write_token_files(documents_df, str(tmp_path), encoder).collect()
    shutil.copy(
        tmp_path / "shards" / entry.file, tmp_path / "shards" / "lost-task.tokens"
    )
    assert read_token_files(spark, str(tmp_path)).count() == 1
    with pytest.raises(FileExistsError):
        write_token_files(documents_df, str(tmp_path), encoder)


def test_task_retries_do_not_affect_output(spark, tmp_path, vocabularies, library):
    class FailOnceEncoder(DocumentEncoder):
        def encode(self, batches):
            yield from super().encode(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("made-up failure")

    rows = [(doc_id, generate_text(20, doc_id)) for doc_id in range(40)]
    encoder = FailOnceEncoder(vocabularies / "word_bpe_49k.json", end_id=2)
    manifest = write_token_files(documents(spark, rows), str(tmp_path), encoder)
    assert len(list((tmp_path / "shards").iterdir())) > manifest.count()
    actual_df = read_token_files(spark, str(tmp_path)).drop("start")
    assert_same_rows(
        actual_df, ((doc_id, ids_of(library, text)) for doc_id, text in rows)
    )


def test_empty_input_writes_empty_corpus(spark, tmp_path, encoder):
    assert not write_token_files(documents(spark, []), str(tmp_path), encoder).collect()
    assert not read_token_files(spark, str(tmp_path)).collect()
