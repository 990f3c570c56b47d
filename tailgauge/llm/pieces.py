"""Exact encoding and decoding for SentencePiece BPE models, using a backtracking encoder.

A token sequence is the BPE encoding of a text if and only if re-encoding each adjacent pair yields
the same two tokens (van Antwerpen and Neubeck, 2024). The encoder therefore picks the longest
matching piece that is compatible with the previous one, falls back to shorter pieces, and
backtracks from dead ends, which are recorded in a bitset so they are not revisited. Runtime is
linear in word length. Each task encodes every distinct word once, and no shuffle is required.
"""

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tailgauge.llm.batches import (
    WordCache,
    buffers_to_strings,
    map_texts,
    lengths_to_offsets,
    strings_to_buffers,
    split_before_spaces,
)
from tailgauge.llm.columns import expand_struct

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")
_REPLACEMENT = "\N{REPLACEMENT CHARACTER}"
# Never occurs in valid UTF-8. Stops bytes around a control piece from decoding as one character.
_SEPARATOR_BYTE = 0xFF
_NO_PIECE = -1
_NO_MERGE = float("-inf")
_PAIR_CACHE_SIZE = 2**18

# Used to detect normalisation: any normaliser other than the identity changes this text.
_PROBE_TEXT = " A  \N{LATIN SMALL LIGATURE FI}\te\N{COMBINING ACUTE ACCENT} "


def encode(
    docs: DataFrame,
    model_path: str,
    *,
    begin: bool = False,
    end: bool = False,
    text_col: str = "text",
) -> DataFrame:
    """Add a ``token_ids`` column encoding each full text, with optional BOS and EOS ids.

    Null or empty texts produce only the requested BOS and EOS ids. Rows are encoded independently,
    so duplicates are preserved and empty input gives empty output. The model is loaded on the driver.
    """
    model = PieceModel(model_path)
    ids = map_texts(text_col, lambda: Encoder(model, begin, end), "array<int>")
    return expand_struct(docs, F.struct(ids.alias("token_ids")))


def decode(
    df: DataFrame, model_path: str, token_ids_col: str = "token_ids"
) -> DataFrame:
    """Add a ``decoded`` column with the text for each array of token ids.

    Null arrays decode to the empty string, and null or out-of-range ids map to the unknown piece.
    Each byte piece that is not part of a valid UTF-8 sequence decodes to U+FFFD.
    """
    model = PieceModel(model_path)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(model.decode, batches)

    return expand_struct(
        df,
        F.struct(F.arrow_udf(decode_batches, "string")(token_ids_col).alias("decoded")),
    )


def round_trip(
    docs: DataFrame,
    model_path: str,
    *,
    begin: bool = False,
    end: bool = False,
    text_col: str = "text",
) -> DataFrame:
    """Apply ``encode`` followed by ``decode`` in a single Python UDF."""
    model = PieceModel(model_path)

    def make_batch_fn():
        encoder = Encoder(model, begin, end)

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = encoder(texts)
            return pa.StructArray.from_arrays(
                [ids, model.decode(ids)], ["token_ids", "decoded"]
            )

        return encode_and_decode

    return expand_struct(
        docs, map_texts(text_col, make_batch_fn, "token_ids array<int>, decoded string")
    )


class PieceModel:
    """Vocabulary of a SentencePiece BPE model with byte fallback and identity normalisation.

    Raises ValueError for other models. Pieces are stored with space marks replaced by plain spaces.
    """

    def __init__(self, path: str):
        processor = SentencePieceProcessor(model_file=str(path))
        self.begin_id = processor.bos_id()
        self.end_id = processor.eos_id()
        self.unknown_id = processor.unk_id()
        self.byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        self.prefix = " " * processor.normalize("a").count(_SPACE_MARK)
        ids = range(processor.get_piece_size())
        self.pieces = [
            processor.id_to_piece(piece_id).replace(_SPACE_MARK, " ")
            for piece_id in ids
        ]
        reserved_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
        )
        self.ids = {
            self.pieces[i]: i
            for i in ids
            if not any(check(i) for check in reserved_checks)
        }
        self.scores = {piece: processor.get_score(i) for piece, i in self.ids.items()}
        self._require_support(processor)

        surfaces = [
            b"" if processor.is_control(i) else self.pieces[i].encode() for i in ids
        ]
        surfaces[self.unknown_id] = processor.decode([self.unknown_id]).encode()
        for byte, piece in enumerate(self.byte_ids):
            surfaces[piece] = (
                _REPLACEMENT.encode() if byte == _SEPARATOR_BYTE else bytes([byte])
            )
        unprefixed = list(surfaces)
        for piece, i in self.ids.items():
            unprefixed[i] = piece.removeprefix(self.prefix).encode()
        self._surfaces = pa.array(
            [*surfaces, *unprefixed, bytes([_SEPARATOR_BYTE])], pa.large_binary()
        )
        self._is_visible = np.array([bool(surface) for surface in surfaces])
        self._is_byte = np.isin(ids, self.byte_ids)

    def merge(self, text: str) -> list[str]:
        """Tokenise a short text with reference BPE, merging the leftmost top-scoring pair first."""
        symbols, get_score = list(text), self.scores.get
        pair_scores = [
            get_score(left + right, _NO_MERGE) for left, right in pairwise(symbols)
        ]
        while pair_scores and (best_score := max(pair_scores)) > _NO_MERGE:
            pos = pair_scores.index(best_score)
            symbols[pos] += symbols.pop(pos + 1)
            del pair_scores[pos]
            if pos:
                pair_scores[pos - 1] = get_score(
                    symbols[pos - 1] + symbols[pos], _NO_MERGE
                )
            if pos < len(pair_scores):
                pair_scores[pos] = get_score(symbols[pos] + symbols[pos + 1], _NO_MERGE)
        return symbols

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each array of ids, stripping the dummy prefix from its first visible piece."""
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ids = id_lists.flatten().fill_null(self.unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self.pieces)), ids, self.unknown_id)
        is_visible = self._is_visible[ids]
        visible_indices = np.append(np.flatnonzero(is_visible), len(ids))
        first_visible = visible_indices[np.searchsorted(visible_indices, offsets[:-1])]
        control_indices = np.flatnonzero(~is_visible[:-1])
        ids[control_indices[self._is_byte[ids[control_indices + 1]]]] = (
            len(self._surfaces) - 1
        )
        ids[first_visible[first_visible < offsets[1:]]] += len(self.pieces)
        data, byte_offsets = strings_to_buffers(self._surfaces.take(ids))
        encoded = buffers_to_strings(data, byte_offsets[offsets], pa.large_binary())
        try:
            return encoded.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([_decode_leniently(text) for text in encoded.to_pylist()])

    def _require_support(self, processor: SentencePieceProcessor) -> None:
        if (
            processor.normalize(_PROBE_TEXT).replace(_SPACE_MARK, " ")
            != self.prefix + _PROBE_TEXT
        ):
            raise ValueError("only models that leave texts unnormalised are supported")
        if self.unknown_id in self.byte_ids:
            raise ValueError("only models that fall back on bytes are supported")
        for piece, i in self.ids.items():
            if (
                processor.is_unused(i)
                or " " in piece.lstrip(" ")
                or not self.ids.keys() >= set(piece)
            ):
                raise ValueError(
                    f"piece {piece!r} is unused, spans words or has unknown letters"
                )
        probe = "".join(list(self.ids)[:: len(self.ids) // 100 + 1])
        if processor.encode(probe) != [
            self.ids.get(p) for p in self.merge(self.prefix + probe)
        ]:
            raise ValueError("only merge-type (BPE) models are supported")


def _decode_leniently(encoded: bytes) -> str:
    parts = (
        part.decode(errors="surrogateescape")
        for part in encoded.split(bytes([_SEPARATOR_BYTE]))
    )
    return _INVALID_BYTE_PATTERN.sub(_REPLACEMENT, "".join(parts))


class Encoder:
    """Per-task BPE encoder with an Aho-Corasick automaton and caches for words and token pairs."""

    def __init__(self, model: PieceModel, begin: bool = False, end: bool = False):
        self._model = model
        self._begin = begin
        self._end = end
        self._lengths = [len(piece) for piece in model.pieces]
        self._shorter = [_NO_PIECE] * len(model.pieces)
        self._automaton = ahocorasick.Automaton()
        for piece, i in model.ids.items():
            self._automaton.add_word(piece, (len(piece) - 1, i))
            prefixes = (piece[:length] for length in range(len(piece) - 1, 0, -1))
            self._shorter[i] = next(
                (model.ids[p] for p in prefixes if p in model.ids), _NO_PIECE
            )
        self._automaton.make_automaton()
        self._may_follow = lru_cache(_PAIR_CACHE_SIZE)(self._survive_merging)
        self._encode_words = WordCache(lambda words: map(self._encode_word, words))

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Encode each text as an array of token ids."""
        spaced = pc.replace_substring(texts, _SPACE_MARK, " ")
        prefixed = pc.binary_replace_slice(spaced, 0, 0, self._model.prefix)
        words = split_before_spaces(pc.if_else(pc.equal(texts, ""), texts, prefixed))
        packed = pa.array(self._encode_words(words.distinct), pa.large_binary())
        data, byte_offsets = strings_to_buffers(packed.take(words.codes))
        ids = data.view(np.int32)
        offsets = byte_offsets[words.offsets] // ids.itemsize
        if self._begin:
            ids = np.insert(ids, offsets[:-1], self._model.begin_id)
            offsets += np.arange(len(offsets))
        if self._end:
            ids = np.insert(ids, offsets[1:], self._model.end_id)
            offsets += np.arange(len(offsets))
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)

    def _encode_word(self, word: str) -> bytes:
        """Encode a word as packed ids. Unknown characters split the word and use byte fallback."""
        longest_matches = [_NO_PIECE] * (len(word) + 1)
        for end_index, (offset, piece_id) in self._automaton.iter(word):
            longest_matches[end_index - offset] = piece_id
        ids, start = [], 0
        while start < len(word):
            stop = longest_matches.index(_NO_PIECE, start)
            ids += self._backtrack(longest_matches[start : stop + 1])
            if stop < len(word):
                ids += [self._model.byte_ids[byte] for byte in word[stop].encode()]
            start = stop + 1
        return array("i", ids).tobytes()

    def _backtrack(self, longest_matches: list[int]) -> list[int]:
        """Find the unique sequence of compatible pieces.

        ``longest_matches`` holds the longest piece at each position, followed by an end sentinel.
        """
        lengths = self._lengths
        prefix_ids = self._shorter
        is_compatible = self._may_follow
        size = len(longest_matches) - 1
        dead_ends = bytearray(size // 8 + 1)
        stack = [_NO_PIECE]
        pos = 0
        piece_id = longest_matches[0]
        while pos < size:
            if piece_id == _NO_PIECE:
                dead_ends[pos >> 3] |= 1 << (pos & 7)
                piece_id = stack.pop()
                pos -= lengths[piece_id]
                piece_id = prefix_ids[piece_id]
                continue
            next_pos = pos + lengths[piece_id]
            if not dead_ends[next_pos >> 3] >> (next_pos & 7) & 1 and is_compatible(
                stack[-1], piece_id
            ):
                stack.append(piece_id)
                pos = next_pos
                piece_id = longest_matches[next_pos]
            else:
                piece_id = prefix_ids[piece_id]
        return stack[1:]

    def _survive_merging(self, left_id: int, right_id: int) -> bool:
        pieces = [self._model.pieces[i] for i in (left_id, right_id) if i != _NO_PIECE]
        return self._model.merge("".join(pieces)) == pieces
