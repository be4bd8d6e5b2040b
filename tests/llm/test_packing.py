"""Tests that sequence packing preserves all tokens, leaves no gaps and minimizes unused capacity."""

import math
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, checksum, documents, generate_text
from tests.support import assert_same_rows
from wharfline.llm.packing import (
    assemble_sequences,
    pack_minimum_slack_bins,
    pack_documents,
)
from wharfline.llm.queries import packed_pieces
from wharfline.llm.tokenizing import DocumentEncoder
from wharfline.session import settings


@pytest.fixture(scope="module")
def library(vocabularies):
    return Tokenizer.from_file(str(vocabularies / "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def encoder(vocabularies):
    return DocumentEncoder(vocabularies / "byte_bpe_50k.json", end_id=2)


def build_expected_pieces(tokenizer, rows, capacity):
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for piece_index, end in enumerate(
            reversed(range(len(token_ids), 0, -capacity))
        ):
            start = max(end - capacity, 0)
            yield doc_id, piece_index, start, end - start, token_ids[start:end]


def count_gapless_sequences(pieces, capacity):
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@given(st.lists(st.integers(1, 20), max_size=11))
def test_each_bin_contains_longest_remaining_item_with_minimum_slack(lengths):
    remaining = Counter(lengths)
    for bin_items, bin_count in pack_minimum_slack_bins(Counter(lengths), 20):
        for _ in range(bin_count):
            *others, longest = sorted(remaining.elements())
            sums = (
                longest + sum(subset)
                for n in range(11)
                for subset in combinations(others, n)
            )
            assert sum(bin_items.elements()) == max(
                total for total in sums if total <= 20
            )
            assert bin_items <= remaining and longest in bin_items
            remaining -= bin_items
    assert not remaining


def test_minimum_slack_uses_fewer_bins_than_greedy_fit():
    bins = list(pack_minimum_slack_bins({3: 2 * 10**12, 2: 4 * 10**12}, 7))
    assert bins == [(Counter({3: 1, 2: 2}), 2 * 10**12)]


def test_sample_document_packing_is_near_optimal(
    spark, sample_dir, sample_documents, library
):
    actual = packed_pieces(spark, sample_dir).collect()
    expected = build_expected_pieces(
        library, ((row["doc_id"], row["text"]) for row in sample_documents), 1024
    )
    assert_same_rows(
        (row[:5] for row in actual), ((*p[:4], checksum(p[4])) for p in expected)
    )
    min_sequences = math.ceil(sum(row.length for row in actual) / 1024)
    assert count_gapless_sequences(actual, 1024) <= 1.005 * min_sequences


def test_packs_all_edge_case_and_duplicate_rows(spark, encoder, library):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, "no id"), (50, "same"), (50, " a" * 63)] * 20,
    ]
    pieces_df = pack_documents(documents(spark, rows), encoder, capacity=64)
    actual = pieces_df.collect()
    assert_same_rows(
        (row[:5] for row in actual), build_expected_pieces(library, rows, 64)
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(pieces_df).collect()
    }
    assert sorted(sequences) == list(range(count_gapless_sequences(actual, 64)))
    for piece in actual:
        _, token_ids, offsets = sequences[piece.sequence_id]
        assert (
            token_ids[piece.offset :][: piece.length] == piece.ids
            and piece.offset in offsets
        )


def test_packing_is_independent_of_partitioning(spark, encoder):
    rows = [(doc_id, generate_text(doc_id % 7, doc_id)) for doc_id in range(300)]
    expected = pack_documents(
        documents(spark, rows, partitions=1), encoder, 32
    ).collect()
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        assert_same_rows(pack_documents(documents(spark, rows), encoder, 32), expected)


def test_equal_length_pieces_do_not_cause_partition_skew(spark, encoder):
    docs_df = documents(
        spark, [(doc_id, "one and the same text") for doc_id in range(4000)]
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        pieces_df = pack_documents(docs_df, encoder).selectExpr(
            "*", "spark_partition_id() AS task"
        )
        assert max(Counter(piece.task for piece in pieces_df.collect()).values()) < 1200


def test_empty_input_returns_no_rows(spark, encoder):
    assert not pack_documents(documents(spark, []), encoder).collect()
