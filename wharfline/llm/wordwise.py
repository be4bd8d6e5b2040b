"""Cached per-word tokenization for tokenizers whose tokens never cross word boundaries."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wharfline.llm.batches import to_utf8_buffers

ID_LIST_TYPE = pa.list_(pa.int32())

# Maximum total size of cached words. There is no eviction, since frequent words appear early.
REMEMBERED_BYTES = 16 << 20

# Matches the two characters around every position where `split_into_words` may split.
WORD_BOUNDARY = "[^ ][ \n]|[A-Za-z][.,!]"

# The second-to-last UTF-8 byte of every non-ASCII whitespace character is one of these.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)


class WordTokenCache:
    """Cache of token IDs for previously tokenized words."""

    def __init__(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], ID_LIST_TYPE)

    def encode(
        self, texts: pa.Array, tokenize: Callable[[list[str]], pa.Array]
    ) -> pa.ListArray:
        """Return the token IDs of each text, passing only uncached words to `tokenize`."""
        words, text_offsets = split_into_words(texts)
        dict_encoded = words.dictionary_encode()
        dict_indices = pc.index_in(self._words, dict_encoded.dictionary)
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[dict_indices.drop_null()] = pc.indices_nonzero(
            dict_indices.is_valid()
        )
        new_words = dict_encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        ids = pa.concat_arrays([self._ids, tokenize(new_words.to_pylist())])
        if self._words.nbytes + new_words.nbytes <= REMEMBERED_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        ids_by_word = ids.take(cache_indices).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(text_offsets), ids_by_word.values
        )


def split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before whitespace runs and between a letter and clause-ending punctuation.

    Returns the words, including leading whitespace, and each text's offsets into the word array.
    """
    data, offsets = to_utf8_buffers(texts)
    space_indices = np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
    prev_byte = data[space_indices - 1]
    second_prev_byte = data[space_indices - 2]
    after_space = (prev_byte <= ord(" ")) | (
        (prev_byte >= 0x80) & np.isin(second_prev_byte, _WIDE_SPACE_BYTES)
    )
    punct_indices = np.flatnonzero(
        (data == ord(".")) | (data == ord(",")) | (data == ord("!"))
    )
    lowercased = data[punct_indices - 1] | 0x20
    after_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_indices[~after_space]] = is_boundary[
        punct_indices[after_letter]
    ] = is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return words, np.searchsorted(boundaries, offsets)
