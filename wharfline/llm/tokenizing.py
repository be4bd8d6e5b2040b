"""Tokenize documents into token IDs using a ``tokenizers`` vocabulary file."""

import os
import zlib
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from tokenizers import AddedToken, Tokenizer

from wharfline.functions import ColumnOrName
from wharfline.llm.batches import iter_text_slices
from wharfline.llm.wordwise import ID_LIST_TYPE, WordTokenCache

# Batch words to reduce per-call tokenizer overhead. The separator is a Unicode noncharacter.
WORDS_PER_CALL = 200
_WORD_SEPARATOR = chr(0xFDD0)

# Per-word tokenization is enabled only if it matches full-text tokenization on this sample.
_PROBE_TEXT = "It's one of the 2,048  words.\n\nIn the end;\n\tÉté \xa0 ΟΔΟΣ 12 34\r\n(日本 語)\n x "


class EncodedBatch(NamedTuple):
    """A batch of documents with their `doc_ids`, `lengths` in tokens and flattened token `ids`."""

    doc_ids: pa.Array
    lengths: np.ndarray
    ids: np.ndarray


class DocumentEncoder:
    """Encodes full documents without special tokens and appends `end_id` to each.

    The tokenizer file is read on the driver and its contents are serialized with the tasks.
    """

    def __init__(self, tokenizer_file: str, end_id: int) -> None:
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self.end_id = end_id
        max_token_id = max(end_id, *self._load().get_vocab().values())
        self.id_type = np.dtype("<u2" if max_token_id < 1 << 16 else "<u4")
        self._memory = WordTokenCache()

    def encode(self, batches: Iterable[pa.RecordBatch]) -> Iterator[EncodedBatch]:
        """Encode batches of ``doc_id`` and ``text``, treating null text as an empty string."""
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                token_lists = self._encode_texts(batch["text"][row_slice].fill_null(""))
                offsets = token_lists.offsets.to_numpy()
                ids = token_lists.values.to_numpy().astype(self.id_type)
                lengths = np.diff(offsets).astype(np.int64) + 1
                terminated_ids = np.insert(ids, offsets[1:], self.end_id)
                yield EncodedBatch(batch["doc_id"][row_slice], lengths, terminated_ids)

    def _encode_texts(self, texts: pa.Array) -> pa.ListArray:
        if self._goes_by_words:
            return self._memory.encode(texts, self._encode_together)
        return self._encode_apart(texts.to_pylist())

    @cached_property
    def _goes_by_words(self) -> bool:
        per_word_ids = self._memory.encode(
            pa.array([_PROBE_TEXT]), self._encode_together
        )
        return per_word_ids == self._encode_apart([_PROBE_TEXT])

    def _encode_apart(self, texts: list[str]) -> pa.ListArray:
        encodings = self._plain.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], ID_LIST_TYPE)

    def _encode_together(self, words: list[str]) -> pa.ListArray:
        starts = range(0, len(words), WORDS_PER_CALL)
        chunks = (
            _WORD_SEPARATOR.join([*words[start : start + WORDS_PER_CALL], ""])
            for start in starts
        )
        results = (
            self._dividing.encode_batch_fast([chunk], add_special_tokens=False)
            for chunk in chunks
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for (encoding,) in results), np.int32
        )
        separator_indices = np.flatnonzero(
            ids == self._dividing.token_to_id(_WORD_SEPARATOR)
        )
        if len(separator_indices) != len(words):
            return self._encode_apart(words)
        offsets = np.append(0, separator_indices - np.arange(len(words))).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, np.delete(ids, separator_indices))

    @cached_property
    def _plain(self) -> Tokenizer:
        return self._load()

    @cached_property
    def _dividing(self) -> Tokenizer:
        tokenizer = self._load()
        tokenizer.add_tokens([AddedToken(_WORD_SEPARATOR, normalized=True)])
        return tokenizer

    def _load(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def ids_crc32(ids: ColumnOrName) -> Column:
    """Return the unsigned CRC-32 of a list of IDs encoded as little-endian 32-bit integers."""

    def compute_checksums(id_lists: pa.Array) -> pa.Array:
        values = id_lists.values.to_numpy().astype("<i4", copy=False)
        bounds = pairwise(id_lists.offsets.to_numpy().tolist())
        return pa.array(
            [zlib.crc32(values[start:end]) for start, end in bounds], pa.int64()
        )

    return arrow_udf(compute_checksums, "long")(ids)
