"""Toxicity scoring with a k-nearest-neighbours (kNN) classifier.

Each text is a TF-IDF vector over discriminative words and stems, chosen by chi-squared feature
selection (Yang and Pedersen, ICML 1997). Without selection, the topic words of a long text would
outweigh a couple of insults. The rest of the text forms one residual component, orthogonal to all
other texts. One discriminative word in a long text therefore gives low similarity, and several in
a short text give high similarity. The nearest examples by exact cosine similarity cast
similarity-weighted votes, which cross-validated Platt scaling converts to a probability.

The model is fitted on a bounded sample and serialised with the tasks, so scoring needs no shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailgauge.llm.batches import (
    map_texts,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    sanitize_utf8,
    slice_by_bytes,
    split_words,
)
from tailgauge.llm.block_max import BlockMaxIndex, SparseRows
from tailgauge.llm.columns import unique_column_name, expand_struct
from tailgauge.operators.lineage import materialize

_STEM_LENGTHS = range(3, 9)
_FOLDS = 5

# Feature selection thresholds: minimum document frequency, minimum frequency ratio between labels,
# and chi-squared margin above 2 ln n, since chance associations grow with the example count n.
_MIN_EXAMPLES = 3
_MIN_RATIO = 15.0
_CHI_SQUARED_MARGIN = 3.84

# Relax the thresholds for candidate terms, since they may qualify on a subset of the examples.
_SHORTLIST_SLACK = 0.5

# Pseudo-IDF of the residual component, whose term frequency is the text's word count.
_REST_IDF = 4.0

# Smooth each vote towards the overall toxic rate with this weight, so that a few distant
# neighbours have little influence.
_PRIOR_WEIGHT = 1.0

_PREDICTION_SCHEMA = (
    "score double, terms array<string>, "
    "evidence array<struct<doc_id: bigint, toxic: boolean, cosine: double>>"
)


class TermCounts(NamedTuple):
    """Sparse term frequencies and the total word count of each text."""

    rows: SparseRows
    words: np.ndarray

    def take(self, indices: np.ndarray) -> "TermCounts":
        """Return the counts for the texts at the given indices."""
        return TermCounts(self.rows.take(indices), self.words[indices])


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    neighbours: int = 25,
    max_examples: int = 30_000,
    max_terms: int = 20_000,
    max_postings: int = 3_000_000,
) -> "ToxicityModel":
    """Fit a model on the texts in ``docs`` labelled 0 or 1 in ``labels`` (doc_id, toxic).

    Model size is bounded for any input: up to ``max_examples`` labels are sampled by id hash, and
    the most discriminative terms are kept, up to ``max_terms`` terms and ``max_postings`` postings.
    Null ids and labels are ignored. Identical texts are deduplicated into one example, which is
    toxic if any of its labels is. With no training examples, every text scores 0.5.
    """
    sampled_labels = (
        labels.filter(
            F.col("doc_id").isNotNull() & F.col("toxic").cast("int").isin(0, 1)
        )
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    examples = materialize(
        docs.select("doc_id", sanitize_utf8("text").alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(
            F.min("doc_id").cast("long").alias("doc_id"), F.max("toxic").alias("toxic")
        )
    )
    vocabulary = _select_candidate_terms(examples, max_terms, max_postings)
    doc_ids, toxic, counts = _collect_counts(examples, vocabulary)
    platt_coefs = _fit_platt_scaling(
        _out_of_fold_votes(counts, toxic, len(vocabulary), neighbours), toxic
    )
    classifier = Jury(counts, toxic, len(vocabulary), neighbours)
    return ToxicityModel(vocabulary, doc_ids, classifier, platt_coefs)


def score_toxicity(
    docs: DataFrame, model: "ToxicityModel", text: str = "text"
) -> DataFrame:
    """Add the toxicity probability of each full text, with supporting evidence.

    - ``score``: the probability, from 0 to 1.
    - ``terms``: the text's discriminative words and stems, most discriminative first.
    - ``evidence``: the nearest examples by descending similarity, with ties broken by smaller id.

    Texts with no discriminative terms, including null and empty texts, have no evidence and get
    the baseline score learned for such texts. Rows are scored independently from their text alone,
    so duplicates are preserved and empty input gives empty output.
    """
    return expand_struct(docs, map_texts(text, lambda: model.judge, _PREDICTION_SCHEMA))


def drop_toxic(
    docs: DataFrame, model: "ToxicityModel", threshold: float, text: str = "text"
) -> DataFrame:
    """Return the rows that score below ``threshold`` or have no evidence, unchanged."""
    temp_col = unique_column_name(docs, "verdict")
    prediction = F.col(temp_col)
    scored_docs = expand_struct(
        docs,
        F.struct(
            map_texts(text, lambda: model.judge, _PREDICTION_SCHEMA).alias(temp_col)
        ),
    )
    should_keep = (prediction["score"] < threshold) | (
        F.size(prediction["evidence"]) == 0
    )
    return scored_docs.filter(should_keep).drop(temp_col)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: vocabulary, example ids, kNN classifier and Platt scaling coefficients."""

    vocabulary: pa.Array
    doc_ids: np.ndarray
    jury: "Jury"
    curve: np.ndarray

    def judge(self, texts: pa.Array) -> pa.Array:
        """Return the score, terms and evidence for each text."""
        vectors = self.jury.vectors(count_terms(texts, self.vocabulary)[1])
        votes, (offsets, neighbour_idx, cosines) = self.jury.vote(vectors)
        evidence = pa.StructArray.from_arrays(
            [self.doc_ids[neighbour_idx], self.jury.toxic[neighbour_idx], cosines],
            ["doc_id", "toxic", "cosine"],
        )
        columns = {
            "score": _logistic(self.curve[0] + self.curve[1] * votes),
            "terms": _to_list_array(
                vectors.offsets, self.vocabulary.take(vectors.terms)
            ),
            "evidence": _to_list_array(offsets, evidence),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))


class Jury:
    """A kNN classifier over labelled examples, indexed by their discriminative terms."""

    def __init__(
        self, counts: TermCounts, toxic: np.ndarray, n_terms: int, neighbours: int
    ):
        self.toxic, self._neighbours = toxic, neighbours
        self._prior = (toxic.sum() + 1) / (len(toxic) + 2)
        doc_freq = np.bincount(counts.rows.terms, minlength=n_terms)
        toxic_freq = np.bincount(
            counts.rows.terms,
            toxic[offsets_to_parent_indices(counts.rows.offsets)],
            n_terms,
        )
        contingency = (
            toxic_freq,
            doc_freq - toxic_freq,
            float(toxic.sum()),
            float((~toxic).sum()),
        )
        self._idf = _is_discriminative(*contingency) * (
            1 + np.log((1 + len(toxic)) / (1 + doc_freq))
        )
        self._index = BlockMaxIndex(self.vectors(counts), n_terms)

    def vectors(self, counts: TermCounts) -> SparseRows:
        """Return the discriminative components of unit-norm ``(1 + ln count) * idf`` vectors."""
        offsets, terms, values = counts.rows
        weights = (1 + np.log(values)) * self._idf[terms]
        is_selected = weights > 0
        offsets = lengths_to_offsets(is_selected)[offsets]
        weights = weights[is_selected]
        doc_idx = offsets_to_parent_indices(offsets)
        residual = (1 + np.log1p(counts.words)) * _REST_IDF
        norms = np.sqrt(np.bincount(doc_idx, weights**2, len(residual)) + residual**2)
        return SparseRows(offsets, terms[is_selected], weights / norms[doc_idx])

    def vote(self, vectors: SparseRows) -> tuple[np.ndarray, SparseRows]:
        """Return each vector's weighted toxic vote share, and its neighbours with their cosines."""
        sizes = np.diff(vectors.offsets)
        results = [(np.empty(0, np.int32), np.empty(0))]
        for row in np.flatnonzero(sizes):
            results.append(self._index.search(*vectors.row(row), self._neighbours))
            sizes[row] = len(results[-1][0])
        neighbour_idx, cosines = map(np.concatenate, zip(*results))
        offsets = lengths_to_offsets(sizes)
        toxic_weight = np.bincount(
            offsets_to_parent_indices(offsets),
            cosines * self.toxic[neighbour_idx],
            len(sizes),
        )
        total_weight = np.bincount(
            offsets_to_parent_indices(offsets), cosines, len(sizes)
        )
        shares = (toxic_weight + _PRIOR_WEIGHT * self._prior) / (
            total_weight + _PRIOR_WEIGHT
        )
        return shares, SparseRows(offsets, neighbour_idx, cosines)


def count_terms(
    texts: pa.Array, vocabulary: pa.Array | None = None
) -> tuple[pa.Array, TermCounts]:
    """Return the vocabulary (by default, all terms in ``texts``) and each text's term frequencies.

    Terms are lowercase alphanumeric tokens and their stems (prefixes followed by a hyphen).
    """
    words = split_words(texts)
    parts = pc.split_pattern_regex(pc.utf8_lower(words.distinct), r"[^\pL\pM\pN]+")
    tokens = parts.flatten()
    word_idx = pc.list_parent_indices(parts).to_numpy()
    lengths = pc.utf8_length(tokens).to_numpy()
    stems = [pc.utf8_replace_slice(tokens, size, 2**31, "-") for size in _STEM_LENGTHS]
    is_long_enough = np.concatenate([lengths >= size for size in (1, *_STEM_LENGTHS)])
    terms = pa.concat_arrays([tokens, *stems]).filter(is_long_enough)
    word_idx = np.tile(word_idx, 1 + len(stems))[is_long_enough]

    vocabulary = pc.unique(terms) if vocabulary is None else vocabulary
    term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
    term_ids, word_idx = term_ids[term_ids >= 0], word_idx[term_ids >= 0]
    term_ids = term_ids[np.argsort(word_idx, kind="stable")]
    terms_per_word = np.bincount(word_idx, minlength=len(words.distinct))

    hits = np.flatnonzero(terms_per_word[words.codes])
    codes = words.codes[hits]
    doc_idx = offsets_to_parent_indices(words.offsets)[hits].astype(np.int64)
    matched_ids = term_ids[
        concat_ranges(lengths_to_offsets(terms_per_word)[codes], terms_per_word[codes])
    ]
    pairs, counts = np.unique(
        np.repeat(doc_idx, terms_per_word[codes]) << 32 | matched_ids,
        return_counts=True,
    )
    offsets = np.searchsorted(pairs >> 32, np.arange(len(texts) + 1))
    rows = SparseRows(offsets, pairs & (2**32 - 1), counts)
    return vocabulary, TermCounts(rows, np.diff(words.offsets))


def _select_candidate_terms(
    examples: DataFrame, max_terms: int, max_postings: int
) -> pa.Array:
    """Return the terms that pass the relaxed selection thresholds, by descending chi-squared."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in slice_by_bytes(batch["text"])
        ):
            terms, (counts, _) = count_terms(chunk["text"])
            toxic = chunk["toxic"].to_numpy(zero_copy_only=False)[
                offsets_to_parent_indices(counts.offsets)
            ]
            doc_freqs = [
                np.bincount(counts.terms, mask).astype(float)
                for mask in (toxic, ~toxic)
            ]
            yield pa.record_batch([terms, *doc_freqs], ["term", "toxic", "clean"])

    label_counts = examples.agg(
        F.count_if("toxic"), F.count_if(~F.col("toxic"))
    ).first()
    contingency = (F.col("toxic"), F.col("clean"), *map(float, label_counts))
    candidates = (
        examples.mapInArrow(
            count_doc_frequencies, "term string, toxic double, clean double"
        )
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter(_is_discriminative(*contingency, _SHORTLIST_SLACK))
        .orderBy(_chi_squared(*contingency).desc(), "term")
        .limit(max_terms)
        .toArrow()
    )
    cumulative_postings = np.cumsum(
        candidates["toxic"].to_numpy() + candidates["clean"].to_numpy()
    )
    return (
        candidates["term"].combine_chunks().filter(cumulative_postings <= max_postings)
    )


def _collect_counts(
    examples: DataFrame, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray, TermCounts]:
    """Collect the examples' ids, labels and term frequencies to the driver, sorted by id."""

    def count_batch(texts: pa.Array) -> pa.Array:
        _, (rows, word_counts) = count_terms(texts, vocabulary)
        columns = [
            _to_list_array(rows.offsets, rows.terms),
            _to_list_array(rows.offsets, rows.values),
            word_counts,
        ]
        return pa.StructArray.from_arrays(columns, ["terms", "counts", "words"])

    counts_col = map_texts(
        "text", lambda: count_batch, "terms array<long>, counts array<long>, words long"
    )
    table = expand_struct(examples, counts_col).drop("text").toArrow().sort_by("doc_id")
    offsets = lengths_to_offsets(pc.list_value_length(table["terms"]).to_numpy())
    terms, counts = (
        pc.list_flatten(table[name]).to_numpy() for name in ("terms", "counts")
    )
    doc_ids, toxic, word_counts = (
        table[name].to_numpy() for name in ("doc_id", "toxic", "words")
    )
    return doc_ids, toxic, TermCounts(SparseRows(offsets, terms, counts), word_counts)


def _chi_squared(toxic_freq, clean_freq, n_toxic: float, n_clean: float):
    """Compute Yates-corrected chi-squared from columns or arrays of document frequencies."""
    doc_freq = toxic_freq + clean_freq
    total = n_toxic + n_clean
    corrected_diff = (
        (toxic_freq * n_clean - clean_freq * n_toxic) ** 2
    ) ** 0.5 - total / 2
    return (
        total
        * corrected_diff**2
        / (doc_freq * (total - doc_freq) * n_toxic * n_clean + 1)
    )


def _is_discriminative(
    toxic_freq, clean_freq, n_toxic: float, n_clean: float, slack: float = 1.0
):
    toxic_scaled = toxic_freq * n_clean
    clean_scaled = clean_freq * n_toxic
    min_ratio = _MIN_RATIO * slack
    threshold = 2 * math.log(n_toxic + n_clean + 1) + _CHI_SQUARED_MARGIN
    return (
        (toxic_freq + clean_freq >= _MIN_EXAMPLES)
        & (_chi_squared(toxic_freq, clean_freq, n_toxic, n_clean) >= threshold * slack)
        & (
            (toxic_scaled > min_ratio * clean_scaled)
            | (clean_scaled > min_ratio * toxic_scaled)
        )
    )


def _out_of_fold_votes(
    counts: TermCounts, toxic: np.ndarray, n_terms: int, neighbours: int
) -> np.ndarray:
    """Return each example's out-of-fold vote, rerunning feature selection to avoid leakage."""
    votes = np.zeros(len(toxic))
    folds = np.where(toxic, toxic.cumsum(), (~toxic).cumsum()) % _FOLDS
    for fold in range(_FOLDS):
        train_idx = np.flatnonzero(folds != fold)
        test_idx = np.flatnonzero(folds == fold)
        classifier = Jury(counts.take(train_idx), toxic[train_idx], n_terms, neighbours)
        votes[test_idx], _ = classifier.vote(classifier.vectors(counts.take(test_idx)))
    return votes


def _fit_platt_scaling(votes: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Fit the Platt scaling intercept and slope. Label smoothing keeps both finite."""
    targets = np.where(toxic, 1 - 1 / (toxic.sum() + 2), 1 / ((~toxic).sum() + 2))
    inputs = np.column_stack([np.ones(len(votes)), votes])
    coefs = np.zeros(2)
    for _ in range(100):
        probs = _logistic(inputs @ coefs)
        hessian = inputs.T * (probs * (1 - probs)) @ inputs + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (targets - probs))
        coefs += step / max(1.0, np.abs(step).max())
    return coefs


def _logistic(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _to_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
