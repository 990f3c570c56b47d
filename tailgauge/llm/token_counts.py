"""Count byte-level BPE tokens using vectorised merges.

The distinct pre-tokens of a batch are stored in one ragged array of symbols. Each iteration
applies every pre-token's lowest-ranked merge at once and drops pre-tokens with no merges left.
Their final symbols are counted without building a token sequence per text. No shuffle is needed.
"""

import json
import re
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tailgauge.llm.batches import (
    WordCache,
    map_texts,
    lengths_to_offsets,
    split_before_spaces,
)
from tailgauge.llm.columns import expand_struct

_NO_MERGE = np.iinfo(np.uint32).max

# A supported tokenizer must pre-tokenize these the same way, whether concatenated or separate.
_PROBE_TEXTS = ("It's", " 2024,", "  a", " \n\tÉté", " 語", " ")


def count_tokens(docs: DataFrame, tokenizer_path: str, text: str = "text") -> DataFrame:
    """Add ``n_tokens``, the token count of each full text under the given ``tokenizer.json``.

    BOS and EOS tokens are not added, and a special token appearing in a text counts as one. Null
    and empty texts have 0 tokens. Rows are processed independently, so duplicates are preserved
    and empty input gives empty output. The tokenizer file is read on the driver.
    """
    vocabulary = MergeVocabulary(tokenizer_path)
    token_count = map_texts(
        text, lambda: partial(_count_texts, WordCache(vocabulary.count)), "long"
    )
    return expand_struct(docs, F.struct(token_count.alias("n_tokens")))


def _count_texts(count_words: WordCache, texts: pa.Array) -> pa.Array:
    words = split_before_spaces(texts)
    counts = np.array(count_words(words.distinct), np.int64)
    return pa.array(np.diff(lengths_to_offsets(counts[words.codes])[words.offsets]))


class MergeVocabulary:
    """The ranked merges and pre-tokenization rules of a byte-level BPE tokenizer.

    Uses the tokenizer's own normalizer and pre-tokenizer because their Unicode tables differ
    from Python's. Raises ValueError for tokenizers whose tokens cannot be counted exactly.
    """

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(str(path))
        config = json.loads(tokenizer.to_str())
        model = config["model"]
        added_tokens = config["added_tokens"]
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._require_support(model, added_tokens)

        ids = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        self._gap = max(ids.values()) + 1
        alphabet = ByteLevel.alphabet()
        self._inner, self._final = np.zeros((2, max(map(ord, alphabet)) + 1), np.int64)
        for char in alphabet:
            self._inner[ord(char)], self._final[ord(char)] = (
                ids[char],
                ids[char + suffix],
            )
        left, right, self._products = np.array(
            [
                (ids[first], ids[second], ids[first + second])
                for first, second in model["merges"]
            ]
        ).T
        self._pairs = pd.Index(self._pair_keys(left, right))
        longest_first = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._special = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")

    def count(self, words: list[str]) -> list[int]:
        """Return the token count of each text fragment."""
        pre_tokens, offsets, special_counts = [], [0], []
        for word in words:
            parts = self._special.split(word)
            for part in parts:
                pre_tokens += self._pre_tokens(part)
            offsets.append(len(pre_tokens))
            special_counts.append(len(parts) - 1)
        token_counts = self._merge(*self._symbols(pre_tokens))
        return (
            np.diff(lengths_to_offsets(token_counts)[offsets]) + special_counts
        ).tolist()

    def _pre_tokens(self, text: str) -> list[str]:
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        return [
            pre_token for pre_token, _ in self._pre_tokenizer.pre_tokenize_str(text)
        ]

    def _symbols(self, pre_tokens: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened symbol sequences and their lengths.

        Each sequence ends with a sentinel that never merges and is included in its length.
        """
        lengths = np.fromiter(map(len, pre_tokens), np.int64, len(pre_tokens))
        code_points = np.frombuffer("".join(pre_tokens).encode("utf-32-le"), "<u4")
        ends = np.cumsum(lengths)
        symbols = self._inner[code_points]
        symbols[ends - 1] = self._final[code_points[ends - 1]]
        return np.insert(symbols, ends, self._gap), lengths + 1

    def _merge(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply merges until none remain and return the token count of each sequence."""
        token_counts = np.zeros(len(lengths), np.int64)
        seq_ids = np.arange(len(lengths))
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        while len(seq_ids):
            starts = lengths_to_offsets(lengths)[:-1]
            min_ranks = np.minimum.reduceat(ranks, starts)
            is_active = min_ranks != _NO_MERGE
            token_counts[seq_ids[~is_active]] = lengths[~is_active] - 1

            keep_mask = np.repeat(is_active, lengths)
            merge_idx = _drop_overlapping_pairs(
                np.flatnonzero(keep_mask & (ranks == np.repeat(min_ranks, lengths)))
            )
            symbols[merge_idx] = self._products[ranks[merge_idx]]
            keep_mask[merge_idx + 1] = False

            keep_idx = np.flatnonzero(keep_mask)
            seq_ids = seq_ids[is_active]
            symbols = symbols[keep_idx]
            ranks = ranks[keep_idx]
            lengths = np.add.reduceat(keep_mask, starts)[is_active]
            merge_idx = np.searchsorted(keep_idx, merge_idx)
            changed_idx = np.concatenate([merge_idx - 1, merge_idx])
            ranks[changed_idx] = self._ranks(
                symbols[changed_idx], symbols[changed_idx + 1]
            )
        return token_counts

    def _pair_keys(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left * (self._gap + 1) + right

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank. Unknown pairs get -1, which wraps to ``_NO_MERGE``."""
        return self._pairs.get_indexer(self._pair_keys(left, right)).astype(np.uint32)

    def _require_support(self, model: dict, added_tokens: list[dict]) -> None:
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if (
            model["type"] != "BPE"
            or any(map(model.get, unsupported_options))
            or self._pre_tokenizer is None
        ):
            raise ValueError(
                "only plain BPE tokenizers with a pre-tokenizer are supported"
            )
        unsupported_flags = ("single_word", "lstrip", "rstrip", "normalized")
        if any(token[flag] for token in added_tokens for flag in unsupported_flags):
            raise ValueError("added tokens must match exactly as they are written")
        joined_tokens = self._pre_tokens("".join(_PROBE_TEXTS))
        separate_tokens = [
            pre_token for part in _PROBE_TEXTS for pre_token in self._pre_tokens(part)
        ]
        if joined_tokens != separate_tokens or not set("".join(joined_tokens)) <= set(
            ByteLevel.alphabet()
        ):
            raise ValueError(
                "pre-tokens must be byte-level and end before a word's leading space"
            )
        rank_by_token = {
            "".join(pair): rank for rank, pair in enumerate(model["merges"])
        }
        for rank, pair in enumerate(model["merges"]):
            if any(rank_by_token.get(part, -1) >= rank for part in pair):
                raise ValueError(
                    f"merge {pair} comes before a merge that makes one of its parts"
                )


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run (as in ``aaaa``), from the left."""
    run_start = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_start) % 2 == 0]
