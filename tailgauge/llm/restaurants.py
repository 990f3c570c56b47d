"""Executor-side stages of the Pitman-Yor language model, orchestrated by ``language_model``.

Uses Chinese restaurant process terminology: each context is a restaurant, each word is a dish, and
each training occurrence of a word after a context is a customer. Every table in a context's
restaurant is in turn a customer of the parent (unigram) restaurant.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tailgauge.llm.batches import (
    SLICE_BYTES,
    hash_strings,
    lengths_to_offsets,
    offsets_to_parent_indices,
    find_runs,
    splitmix64_mix,
    slice_by_bytes,
    split_words,
)
from tailgauge.llm.packing import pack_numbers, pack_words, unpack_numbers, unpack_words
from tailgauge.llm.seating import TableCountSampler, initial_table_counts

# Serves as both the start-of-text context and the end-of-text token. Real words are never empty.
_BOUNDARY_TOKEN = ""

# Key prefixes that mark counts as belonging to a word, a context or a bigram.
_WORD, _CONTEXT, _BIGRAM = "w", "c", "b"

BIGRAM_BATCH_SCHEMA = "shard int, contexts binary, words binary, runs binary"
REPORT_SCHEMA = "shard int, sender int, keys binary, counts binary, seating binary"
REPLY_SCHEMA = (
    "shard int, sender int, counts binary, seating binary, subtotals array<long>"
)
PARTIAL_SCORES_SCHEMA = "shard int, sums binary"
SCORE_SCHEMA = "key long, tokens double, known double, log_counts double, score double"

# Log values are shuffled as fixed-point multiples of this unit, which pack smaller than doubles.
_LOG_UNIT = 2.0**-32


@dataclass(frozen=True)
class PitmanYor:
    """Pitman-Yor hyperparameters and sampling schedule for ``chains`` independent Gibbs chains.

    In each of ``exchanges`` rounds, shards run ``sweeps`` local Gibbs sweeps, then aggregate their
    counts and resample the parent restaurant.
    """

    discount: float = 0.85
    strength: float = 10.0
    chains: int = 3
    exchanges: int = 2
    sweeps: int = 4
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.discount < 1 and min(self.strength, self.chains, self.sweeps) > 0
        ):
            raise ValueError(
                "need 0 < discount < 1, and positive strength, chains and sweeps"
            )

    def predict(self, customers, tables, total_customers, total_tables, parent_prob):
        """Return a word's probability from its counts, restaurant totals and parent probability."""
        backoff_mass = (self.strength + self.discount * total_tables) * parent_prob
        return (customers - self.discount * tables + backoff_mass) / (
            self.strength + total_customers
        )


@dataclass(frozen=True)
class ShardLayout:
    """Shard count and hashes of the hot keys: contexts and bigrams too frequent for one shard.

    The context of a hot bigram must also be hot, which holds when both are selected by count.
    """

    shards: int
    busy: pd.Index

    def is_busy(self, hashes: np.ndarray) -> np.ndarray:
        """Return a mask of the hot contexts or bigrams, which are spread across shards."""
        return self.busy.get_indexer(hashes.view(np.int64)) >= 0

    def shard_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the shard id for each hash, using the smallest dtype for faster sorting."""
        return (hashes.view(np.uint64) % self.shards).astype(
            np.min_scalar_type(self.shards)
        )


class Bigrams:
    """Dictionary-encoded (context, word) pairs for every token in a batch of texts."""

    def __init__(self, texts: pa.Array):
        distinct, codes, offsets = split_words(pc.ascii_lower(texts))
        self.vocabulary = pa.concat_arrays(
            [distinct, pa.array([_BOUNDARY_TOKEN], distinct.type)]
        )
        self.contexts = np.insert(codes, offsets[:-1], len(distinct))
        self.words = np.insert(codes, offsets[1:], len(distinct))
        self.texts = offsets_to_parent_indices(offsets + np.arange(len(offsets)))
        hashes = hash_strings(self.vocabulary)
        self.context_hashes = hashes[self.contexts]
        self.hashes = _bigram_hashes(self.context_hashes, hashes[self.words])


def tally_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial occurrence counts for each context hash and bigram hash."""
    for texts in (
        batch["text"][rows]
        for batch in batches
        for rows in slice_by_bytes(batch["text"])
    ):
        bigrams = Bigrams(texts)
        hashes = np.concatenate([bigrams.context_hashes, bigrams.hashes]).view(np.int64)
        yield pa.record_batch(
            list(np.unique(hashes, return_counts=True)), ["hash", "count"]
        )


def deal(
    layout: ShardLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Partition rows of ``key``, ``trains`` and ``text`` into one packed bigram batch per shard.

    A bigram's owner shard is chosen by its context hash, or by its own hash if the context is hot.
    Hot bigrams are scored on a shard chosen by document key, and only their counts go to the owner.
    """
    max_bytes = 2 * SLICE_BYTES
    for docs in (
        batch[rows]
        for batch in batches
        for rows in slice_by_bytes(batch["text"], max_bytes)
    ):
        bigrams = Bigrams(docs["text"])
        keys = docs["key"].to_numpy()[bigrams.texts]
        is_training = docs["trains"].to_numpy(zero_copy_only=False)[bigrams.texts]
        is_hot_context = layout.is_busy(bigrams.context_hashes)
        owners = layout.shard_of(
            np.where(is_hot_context, bigrams.hashes, bigrams.context_hashes)
        )
        is_hot_bigram = layout.is_busy(bigrams.hashes)
        hot_indices = np.flatnonzero(is_hot_bigram & is_training)
        hot_hashes = bigrams.hashes[hot_indices]
        _, first_indices, counts = np.unique(
            hot_hashes, return_index=True, return_counts=True
        )
        hot_indices = hot_indices[first_indices]

        shards = np.concatenate(
            [
                np.where(is_hot_bigram, layout.shard_of(keys), owners),
                owners[hot_indices],
            ]
        )
        order = np.argsort(shards, kind="stable")
        contexts, words = (
            bigrams.vocabulary.take(np.concatenate([codes, codes[hot_indices]])[order])
            for codes in (bigrams.contexts, bigrams.words)
        )
        keys = np.concatenate([keys, np.zeros_like(counts)])[order]
        customers = np.concatenate([is_training & ~is_hot_bigram, counts])[order]
        yield _pack_bigram_batches(shards[order], contexts, words, keys, customers)


def _pack_bigram_batches(
    shards: np.ndarray,
    contexts: pa.Array,
    words: pa.Array,
    keys: np.ndarray,
    customers: np.ndarray,
) -> pa.RecordBatch:
    """Pack bigrams by shard, run-length encoding document keys and customer counts.

    Key 0 marks count-only entries that belong to no document.
    """
    changes = [values[1:] != values[:-1] for values in (shards, keys, customers)]
    starts = np.flatnonzero(np.append(True, np.logical_or.reduce(changes)))
    runs = np.stack(
        [keys[starts], customers[starts], np.diff(starts, append=len(shards))]
    )
    partitions = find_runs(shards)
    return pa.record_batch(
        {
            "shard": pa.array([shards[part.start] for part in partitions], pa.int32()),
            "contexts": pack_words(contexts, partitions),
            "words": pack_words(words, partitions),
            "runs": pack_numbers(runs, find_runs(shards[starts])),
        }
    )


class _Tokens(NamedTuple):
    """Dictionary-encoded tokens: ``codes`` index the sorted ``distinct`` values and ``hashes``."""

    distinct: pa.Array
    hashes: np.ndarray
    codes: np.ndarray

    @classmethod
    def of(cls, packed: pa.ChunkedArray) -> "_Tokens":
        tokens = unpack_words(packed)
        order = pc.sort_indices(tokens.dictionary).cast(pa.int64())
        distinct = tokens.dictionary.take(order)
        codes = pc.inverse_permutation(order).take(tokens.indices).to_numpy()
        return cls(distinct, hash_strings(distinct), codes)


class Shard:
    """Model state for one shard, stored as one cell per distinct (context, word) pair.

    All data is sorted and all sampling is seeded, so task retries are deterministic.
    """

    def __init__(self, model: PitmanYor, layout: ShardLayout, bigram_batches: pa.Table):
        self._model = model
        self._layout = layout
        self._number = bigram_batches["shard"][0].as_py()
        contexts = _Tokens.of(bigram_batches["contexts"])
        words = _Tokens.of(bigram_batches["words"])
        self._run_keys, run_customers, self._run_lengths = unpack_numbers(
            bigram_batches["runs"], 3
        )
        self._n_contexts = len(contexts.distinct)
        self._n_words = len(words.distinct)
        pairs, self._cells = _factorize(contexts.codes * self._n_words + words.codes)
        self._contexts, self._words = (
            n.astype(np.int32) for n in divmod(pairs, self._n_words)
        )
        self._customers = _sum_by_group(
            self._cells, np.repeat(run_customers, self._run_lengths), len(pairs)
        )
        # A cell with one customer always has one table, so only cells with more need resampling.
        self._movable = np.flatnonzero(self._customers > 1)
        self._end = pc.index(words.distinct, _BOUNDARY_TOKEN).as_py()
        self._list_shared(contexts, words)

    def _list_shared(self, contexts: _Tokens, words: _Tokens) -> None:
        """Build the keys aggregated across shards: all words, plus the hot contexts and bigrams."""
        is_hot = self._layout.is_busy(contexts.hashes)
        self._busy_contexts = np.flatnonzero(is_hot)
        hot_context_cells = np.flatnonzero(is_hot[self._contexts])
        bigram_hashes = _bigram_hashes(
            contexts.hashes[self._contexts[hot_context_cells]],
            words.hashes[self._words[hot_context_cells]],
        )
        is_hot = self._layout.is_busy(bigram_hashes)
        self._busy_cells = hot_cells = hot_context_cells[is_hot]
        context_tokens = contexts.distinct.take(self._contexts[hot_cells])
        join = pc.binary_join_element_wise
        self._keys = pa.concat_arrays(
            [
                join(_WORD, words.distinct, ""),
                join(_CONTEXT, contexts.distinct.take(self._busy_contexts), ""),
                join(
                    _BIGRAM,
                    context_tokens,
                    words.distinct.take(self._words[hot_cells]),
                    " ",
                ),
            ]
        )
        hashes = [
            words.hashes,
            contexts.hashes[self._busy_contexts],
            bigram_hashes[is_hot],
        ]
        self._poolers = self._layout.shard_of(np.concatenate(hashes))
        self._mailing_order = np.argsort(self._poolers, kind="stable")

    def seat(self) -> pa.Table:
        """Report the initial table counts, which are the same for all chains."""
        tables = initial_table_counts(
            self._customers[self._movable], self._model.discount
        )
        return self._report(np.tile(tables, (self._model.chains, 1)))

    def reseat(self, replies: pa.Table, round_index: int) -> pa.Table:
        """Resample table counts using the parent and cross-shard counts from the last exchange."""
        model = self._model
        rng = np.random.default_rng([model.seed, round_index, self._number])
        sampler = TableCountSampler(self._customers[self._movable], model.discount)
        active_contexts, context_indices = np.unique(
            self._contexts[self._movable], return_inverse=True
        )
        seating = []
        for tables, parent_probs, _, context_tables in self._chains(
            replies, self._pooled(replies)
        ):
            parent_probs = parent_probs[self._words[self._movable]]
            fixed_tables = context_tables[active_contexts] - _sum_by_group(
                context_indices, tables, len(active_contexts)
            )
            for _ in range(model.sweeps):
                total_tables = fixed_tables + _sum_by_group(
                    context_indices, tables, len(active_contexts)
                )
                auxiliary = rng.gamma(model.strength / model.discount + total_tables)
                tables = sampler.draw_tables(
                    auxiliary[context_indices] * parent_probs, rng
                )
            seating.append(tables)
        return self._report(np.stack(seating))

    def score(self, replies: pa.Table) -> pa.Table:
        """Average token probabilities over the chains and sum their negative logs per document."""
        global_counts = self._pooled(replies)
        word_counts = global_counts[0, : self._n_words]
        customers, context_customers = self._whole_counts(
            self._customers, global_counts[0]
        )
        prob_sums = np.zeros(len(customers))
        for _, parent_probs, tables, context_tables in self._chains(
            replies, global_counts
        ):
            totals = context_customers[self._contexts], context_tables[self._contexts]
            prob_sums += self._model.predict(
                customers, tables, *totals, parent_probs[self._words]
            )

        keys, doc_indices = np.unique(self._run_keys, return_inverse=True)
        starts = lengths_to_offsets(self._run_lengths)[:-1]
        cell_stats = (
            self._words == self._end,
            (word_counts == 0)[self._words],
            np.log10(word_counts + 1)[self._words] / _LOG_UNIT,
            -np.log10(prob_sums / self._model.chains) / _LOG_UNIT,
        )
        run_stats = (
            np.add.reduceat(values[self._cells], starts) for values in cell_stats
        )
        sums = [
            _sum_by_group(doc_indices, values, len(keys))
            for values in (self._run_lengths, *run_stats)
        ]
        return _partial_scores(self._layout, np.stack([keys, *sums])[:, keys != 0])

    def _report(self, seating: np.ndarray) -> pa.Table:
        """Pack each shared key's customer and per-chain table counts for its aggregating shard.

        The seating state is attached to the first row only and is returned with the replies.
        """

        def sum_by_key(cells: np.ndarray | slice, counts: np.ndarray) -> np.ndarray:
            by_word = _sum_by_group(self._words[cells], counts[cells], self._n_words)
            by_context = _sum_by_group(
                self._contexts[cells], counts[cells], self._n_contexts
            )
            return np.concatenate(
                [by_word, by_context[self._busy_contexts], counts[self._busy_cells]]
            )

        customers = sum_by_key(slice(None), self._customers)
        extra_customers = (
            sum_by_key(self._movable, self._customers - self._tables(s))
            for s in seating
        )
        counts = np.stack([customers, *(customers - n for n in extra_customers)])[
            :, self._mailing_order
        ]
        target_shards = self._poolers[self._mailing_order]
        partitions = find_runs(target_shards)
        return pa.table(
            {
                "shard": pa.array(
                    [target_shards[part.start] for part in partitions], pa.int32()
                ),
                "sender": pa.array([self._number] * len(partitions), pa.int32()),
                "keys": pack_words(self._keys.take(self._mailing_order), partitions),
                "counts": pack_numbers(_xor_delta_encode(counts), partitions),
                "seating": pack_numbers(seating, [slice(None)])
                + [None] * (len(partitions) - 1),
            }
        )

    def _pooled(self, replies: pa.Table) -> np.ndarray:
        """Unpack global counts per shared key: customers, then per-chain tables and parent tables."""
        counts = unpack_numbers(
            replies.sort_by("sender")["counts"], 1 + 2 * self._model.chains
        )
        for row in _xor_delta_decode(counts):
            row[self._mailing_order] = row.copy()
        return counts

    def _chains(
        self, replies: pa.Table, global_counts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each chain's local seating, parent probabilities, and tables by cell and context."""
        n_chains = self._model.chains
        word_slice = slice(self._n_words)
        *totals, vocab_size = replies["totals"][0].as_py()
        seatings = unpack_numbers(replies["seating"].drop_null(), n_chains)
        for child_row, seating in enumerate(seatings, 1):
            parent_row = child_row + n_chains
            counts = (
                global_counts[child_row, word_slice],
                global_counts[parent_row, word_slice],
                totals[child_row],
                totals[parent_row],
            )
            parent_probs = self._model.predict(*counts, 1 / (vocab_size + 1))
            yield seating, parent_probs, *self._whole_counts(
                self._tables(seating), global_counts[child_row]
            )

    def _tables(self, seating: np.ndarray) -> np.ndarray:
        tables = np.minimum(self._customers, 1)
        tables[self._movable] = seating
        return tables

    def _whole_counts(
        self, local_counts: np.ndarray, global_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return counts by cell and by context, using the global counts for hot keys."""
        by_cell = local_counts.copy()
        by_context = _sum_by_group(self._contexts, local_counts, self._n_contexts)
        hot_counts = np.split(
            global_counts[self._n_words :], [len(self._busy_contexts)]
        )
        by_context[self._busy_contexts], by_cell[self._busy_cells] = hot_counts
        return by_cell, by_context


def _partial_scores(layout: ShardLayout, sums: np.ndarray) -> pa.Table:
    """Partition partial sums by document key (``sums[0]``) into one row per target shard."""
    shards = layout.shard_of(sums[0].copy())
    order = np.argsort(shards, kind="stable")
    return pa.table(
        {
            "shard": pa.array(np.unique(shards), pa.int32()),
            "sums": pa.array(
                pack_numbers(sums[:, order], find_runs(shards[order])), pa.binary()
            ),
        }
    )


def add_up(partial_scores: pa.Table) -> pa.Table:
    """Aggregate partial scores into per-document metrics.

    Duplicate rows share a key, so sums are divided by the number of end tokens (one per copy).
    """
    keys, *partial_sums = unpack_numbers(partial_scores["sums"], 6)
    keys, doc_indices = np.unique(keys, return_inverse=True)
    tokens, copies, unknown, log_counts, loss = (
        np.bincount(doc_indices, row) for row in partial_sums
    )
    metrics = (tokens, tokens - unknown, log_counts * _LOG_UNIT, 0 - loss * _LOG_UNIT)
    names = ["key", "tokens", "known", "log_counts", "score"]
    return pa.table([keys, *(metric / copies for metric in metrics)], names)


def aggregate_reports(
    model: PitmanYor, layout: ShardLayout, round_index: int, reports: pa.Table
) -> pa.Table:
    """Sum the counts for one shard's keys, sample its words' parent tables and reply to each report.

    The first reply's ``subtotals`` holds these words' summed counts and the number with customers.
    """
    shard_id, reports = reports["shard"][0].as_py(), reports.sort_by("sender")
    keys = unpack_words(reports["keys"])
    codes = keys.indices.to_numpy()
    packed_counts = (reports["counts"][row : row + 1] for row in range(len(reports)))
    report_counts = [
        _xor_delta_decode(unpack_numbers(packed, 1 + model.chains))
        for packed in packed_counts
    ]
    offsets = lengths_to_offsets([counts.shape[1] for counts in report_counts])
    sums = np.stack(
        [
            _sum_by_group(codes, row, len(keys.dictionary))
            for row in np.hstack(report_counts)
        ]
    )

    is_word = pc.starts_with(keys.dictionary, _WORD).to_numpy(zero_copy_only=False)
    known_words = np.flatnonzero(is_word & (sums[0] > 0))
    rng = np.random.default_rng([model.seed, round_index, shard_id, layout.shards])
    parent_tables = np.zeros_like(sums[1:])
    for tables, customers in zip(parent_tables, sums[1:]):
        tables[known_words] = _sample_parent_tables(
            model, customers[known_words], 1 / layout.shards, rng
        )

    sums = np.vstack([sums, parent_tables])
    subtotals = [*sums[:, known_words].sum(axis=1).tolist(), len(known_words)]
    partitions = [slice(start, end) for start, end in zip(offsets, offsets[1:])]
    return pa.table(
        {
            "shard": reports["sender"],
            "sender": reports["shard"],
            "counts": pack_numbers(_xor_delta_encode(sums)[:, codes], partitions),
            "seating": reports["seating"],
            "subtotals": pa.array([subtotals] + [None] * (len(reports) - 1)),
        }
    )


def _sample_parent_tables(
    model: PitmanYor, customers: np.ndarray, fraction: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample parent table counts under a uniform base distribution.

    ``customers`` covers a random ``fraction`` of the vocabulary, treated as representative of it all.
    """
    sampler = TableCountSampler(customers, model.discount)
    tables = initial_table_counts(customers, model.discount)
    for _ in range(model.sweeps):
        auxiliary = rng.gamma(fraction * model.strength / model.discount + tables.sum())
        rates = np.full(len(customers), auxiliary / (len(customers) + fraction))
        tables = sampler.draw_tables(rates, rng)
    return tables


def _bigram_hashes(context_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    return splitmix64_mix(context_hashes * np.uint64(3) + word_hashes)


def _factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values and the inverse indices, like ``np.unique``."""
    index_bits = len(values).bit_length()
    if values.max() >> (63 - index_bits):
        return np.unique(values, return_inverse=True)
    # Sorting values with their indices packed into the low bits is several times faster than argsort.
    packed = np.sort(values << index_bits | np.arange(len(values)))
    sorted_values = packed >> index_bits
    is_first = np.append(True, sorted_values[1:] != sorted_values[:-1])
    codes = np.empty(len(values), np.int32)
    codes[packed & (2**index_bits - 1)] = np.cumsum(is_first, dtype=np.int32) - 1
    return sorted_values[is_first], codes


def _sum_by_group(
    group_ids: np.ndarray, counts: np.ndarray, n_groups: int
) -> np.ndarray:
    return np.rint(np.bincount(group_ids, counts, n_groups)).astype(np.int64)


def _xor_delta_encode(counts: np.ndarray) -> np.ndarray:
    """XOR each row with the previous one. Chains have similar counts, so few bits remain set."""
    return np.vstack([counts[:1], counts[1:] ^ counts[:-1]])


def _xor_delta_decode(counts: np.ndarray) -> np.ndarray:
    return np.bitwise_xor.accumulate(counts, out=counts)
