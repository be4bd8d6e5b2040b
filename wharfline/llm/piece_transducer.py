"""SentencePiece encoding as the shortest path through a weighted finite-state transducer.

A model is compiled to the cascade ``normaliser ∘ (pieces ∪ byte fallback)* ∘ pair filter``.
Composing a text with the cascade produces a lattice of all its segmentations, and the shortest path
in the tropical semiring (min, +) is its encoding. An arc's weight is the negated piece score.

This is sufficient for a unigram model. In a BPE model, scores only define merge priority, so the
minimum-weight path can differ from the BPE result. However, a segmentation matches BPE if and only
if BPE reproduces each of its adjacent pairs unchanged (Berglund, Martens and van der Merwe, 2024).
The pair filter assigns infinite weight to all other pairs, so the shortest path yields the same ids
as the ``sentencepiece`` library for both model types.
"""

import re
from functools import cached_property
from itertools import pairwise
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from wharfline.functions import ColumnOrName
from wharfline.llm.batches import (
    SLICE_BYTES,
    WorkerCachedObject,
    map_texts,
    slice_by_size,
)
from wharfline.llm.piece_model import SPACE_MARK, PieceKind, Piece, PieceModel
from wharfline.llm.wordwise import ID_LIST_TYPE, WORD_BOUNDARY, WordTokenCache

# An out-of-vocabulary character gets the maximum piece weight plus this penalty.
UNKNOWN_PENALTY = 10.0
# The pair filter's weight cache is cleared once it exceeds this many entries.
MAX_CACHED_PAIRS = 2_000_000


def encode_pieces(text: ColumnOrName, model: PieceModel) -> Column:
    """Encode text to token ids without truncation. Empty text yields no ids; null stays null."""
    encoder = WorkerCachedObject(Encoder(model))
    return map_texts(lambda texts: encoder.get().encode(texts), "array<int>", text)


def decode_pieces(ids: ColumnOrName, model: PieceModel) -> Column:
    """Decode token ids to the original text, as normalised by the model.

    Null input returns null. Control ids are skipped, null and out-of-range ids decode to the
    model's unknown token, and invalid UTF-8 becomes U+FFFD. A ``▁`` decodes to a space.
    """
    decoder = Decoder(model)

    def decode(id_lists: pa.Array) -> pa.Array:
        sizes = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        slices = slice_by_size(sizes, SLICE_BYTES // 4)
        return pa.concat_arrays([decoder.decode(id_lists[rows]) for rows in slices])

    return make_valid_utf8(arrow_udf(decode, "binary")(ids).cast("string"))


class Normaliser:
    """The first transducer in the cascade. It is deterministic, so it can be applied directly."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        # Character map layout: trie size, double-array trie, replacement strings.
        trie_end = 4 + int.from_bytes(model.character_map[:4], "little")
        self._trie = np.frombuffer(model.character_map[4:trie_end], "<u4").tolist()
        self._replacements = model.character_map[trie_end:]

    def __call__(self, text: str) -> str:
        if not text:
            return text
        if self._trie:
            text = self._rewrite(text.encode()).decode()
        if self._model.squeezes_spaces:
            text = re.sub("  +", " ", text.lstrip(" "))
        text = " " * self._model.adds_prefix + text.replace(SPACE_MARK, " ")
        return text.rstrip(" ") if self._model.squeezes_spaces else text

    def _rewrite(self, data: bytes) -> bytes:
        rewritten, pos = bytearray(), 0
        while pos < len(data):
            replacement, pos = self._longest_rule(data, pos)
            rewritten += replacement
        return rewritten

    def _longest_rule(self, data: bytes, start: int) -> tuple[bytes, int]:
        """Return the replacement and end offset of the longest match at `start`."""
        trie = self._trie
        longest_match = data[start : start + 1], start + 1
        state = self._jump(trie[0])
        for pos in range(start, len(data)):
            state ^= data[pos]
            unit = trie[state]
            if unit & 0x800000FF != data[pos]:
                break
            state ^= self._jump(unit)
            if unit & 0x100:
                offset = trie[state] & 0x7FFFFFFF
                longest_match = (
                    self._replacements[offset : self._replacements.index(0, offset)],
                    pos + 1,
                )
        return longest_match

    @staticmethod
    def _jump(unit: int) -> int:
        return (unit >> 10) << ((unit & 0x200) >> 6)


class Encoder:
    """The full transducer cascade. Byte fallback and the pair filter are expanded lazily."""

    def __init__(self, model: PieceModel) -> None:
        self._normalise = Normaliser(model)
        self._is_bpe = model.is_bpe
        vocab = model.ids_of(PieceKind.NORMAL)
        self._weights = {
            text: -model.pieces[token_id].score for text, token_id in vocab.items()
        }
        self._outputs = {text: [token_id] for text, token_id in vocab.items()}
        self._byte_ids = model.ids_of(PieceKind.BYTE)
        (self._unknown_id,) = model.ids_of(PieceKind.UNKNOWN).values()
        self._unknown_weight = max(self._weights.values()) + UNKNOWN_PENALTY
        # If no piece crosses a word boundary, each word can be encoded independently.
        spans_words = any(re.search(WORD_BOUNDARY, piece) for piece in vocab)
        self._memory = WordTokenCache() if self._byte_ids and not spans_words else None
        self._weighed_pairs = 0

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids for each text."""
        normalised = [self._normalise(text or "") for text in texts.to_pylist()]
        if self._memory:
            id_lists = self._memory.encode(
                pa.array(normalised, pa.string()), self._shortest_paths
            )
        else:
            id_lists = self._shortest_paths(normalised)
        return pa.ListArray.from_arrays(
            id_lists.offsets, id_lists.values, mask=texts.is_null()
        )

    @cached_property
    def _lexicon(self) -> ahocorasick.Automaton:
        """The piece matcher. Entries hold a piece, its length and weights by previous piece."""
        lexicon = ahocorasick.Automaton()
        for piece in self._weights:
            lexicon.add_word(piece, (piece, len(piece), {}))
        return lexicon

    def _shortest_paths(self, texts: list[str]) -> pa.ListArray:
        for char in set("".join(texts)) - self._outputs.keys():
            self._lexicon.add_word(char, (char, 1, {}))
            byte_pieces = (f"<0x{byte:02X}>" for byte in char.encode())
            self._outputs[char] = [
                self._byte_ids.get(p, self._unknown_id) for p in byte_pieces
            ]
        self._lexicon.make_automaton()
        if self._weighed_pairs > MAX_CACHED_PAIRS:
            self._weighed_pairs = 0
            for _, _, weight_cache in self._lexicon.values():
                weight_cache.clear()
        return pa.array(
            [self._output(self._shortest_path(text)) for text in texts], ID_LIST_TYPE
        )

    def _shortest_path(self, text: str) -> list[str]:
        """Return the pieces on the minimum-weight path through the text's lattice.

        State ``n`` follows character ``n``, and state -1 is the start. The pair filter allows only
        one path into each state, so states do not need to be split by incoming piece.
        """
        distance = [inf] * len(text) + [0.0]
        best_piece = [""] * (len(text) + 1)
        for state, (piece, length, weight_cache) in self._lexicon.iter(text):
            prev_piece = best_piece[state - length]
            weight = weight_cache.get(prev_piece)
            if weight is None:
                weight = weight_cache[prev_piece] = self._weight(prev_piece, piece)
            total = distance[state - length] + weight
            if total < distance[state]:
                distance[state], best_piece[state] = total, piece
        path, state = [], len(text) - 1
        while state >= 0:
            path.append(best_piece[state])
            state -= len(path[-1])
        return path[::-1]

    def _weight(self, prev_piece: str, piece: str) -> float:
        self._weighed_pairs += 1
        pair = [prev_piece, piece] if prev_piece else [piece]
        if self._is_bpe and self._merged(prev_piece + piece) != pair:
            return inf
        return self._weights.get(piece, self._unknown_weight)

    def _merged(self, pair: str) -> list[str]:
        """Apply BPE merges to two concatenated pieces, lowest weight first and leftmost on ties."""
        symbols = list(pair)
        while len(symbols) > 1:
            weights = [
                self._weights.get(left + right, inf)
                for left, right in pairwise(symbols)
            ]
            pos = weights.index(min(weights))
            if weights[pos] == inf:
                break
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        return symbols

    def _output(self, path: list[str]) -> list[int]:
        ids = [token_id for piece in path for token_id in self._outputs[piece]]
        if self._byte_ids:
            return ids
        # Without byte fallback, consecutive unknown characters collapse into one id.
        return [
            cur
            for prev, cur in pairwise([None, *ids])
            if not prev == cur == self._unknown_id
        ]


class Decoder:
    """The inverse cascade. Maps each token id to its bytes and strips the added prefix space."""

    def __init__(self, model: PieceModel) -> None:
        def piece_to_bytes(piece: Piece) -> bytes:
            if piece.kind == PieceKind.BYTE:
                return bytes.fromhex(piece.text[3:5])
            special = {PieceKind.CONTROL: b"", PieceKind.UNKNOWN: model.unknown_surface}
            return special.get(piece.kind, piece.text.encode())

        self._surfaces = pa.array(map(piece_to_bytes, model.pieces), pa.binary())
        (self._unknown_id,) = model.ids_of(PieceKind.UNKNOWN).values()
        self._unknown_surface = model.unknown_surface
        self._adds_prefix = model.adds_prefix

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to UTF-8 bytes."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown_id)
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        offsets = pa.array(np.append(0, np.cumsum(lengths)), pa.int32())
        parts = pa.ListArray.from_arrays(
            offsets, self._surfaces.take(ids), mask=id_lists.is_null()
        )
        texts = pc.binary_join(parts, b"")
        if not self._adds_prefix:
            return texts
        has_prefix = pc.and_not(
            pc.starts_with(texts, " "), pc.starts_with(texts, self._unknown_surface)
        )
        return pc.if_else(has_prefix, pc.binary_replace_slice(texts, 0, 1, b""), texts)
