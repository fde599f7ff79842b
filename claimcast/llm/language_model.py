"""Score documents with an n-gram model of the corpus, smoothed by deleted interpolation.

A token's probability interpolates a uniform distribution with the maximum-likelihood estimates of
each order. The weights are bucketed by the length of the longest context seen in training and by
its log2 frequency. They are fitted by expectation-maximisation on leave-one-out events: each
training document in turn is subtracted from the counts and predicted from the rest.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from claimcast.llm.columns import isolate_passthrough_columns
from claimcast.llm.shards import SHARD_BYTES, Shards
from claimcast.llm.staging import materialise
from claimcast.llm.words import (
    bounds,
    hash_ngrams,
    hash_words,
    concat_ranges,
    split_words,
)

MAX_ORDER = 3

# Counts and estimates are binned by powers of two; this many bins cover the range of a long.
_N_LOG2_BINS = 64
_N_BUCKETS = (MAX_ORDER + 1) * _N_LOG2_BINS

# Sentinel word hashes for the start-of-document and end-of-document tokens.
_START = 0x243F6A8885A308D3
_END = 0x13198A2E03707344

_EM_TOLERANCE = 1e-7


@dataclass(frozen=True)
class ScoredCorpus:
    scores: DataFrame
    train_tokens: int
    distinct_tokens: int
    # One row per bucket: the interpolation weights for uniform, unigram, bigram and so on.
    weights: np.ndarray


class _ShardTokens:
    """The tokens of one shard: each document's words followed by an end token."""

    def __init__(self, rows: pa.RecordBatch):
        words, n_words = split_words(pc.ascii_lower(rows["text"]))
        self.lengths = n_words + 1
        self.edges = bounds(self.lengths)
        self.trains = np.repeat(
            rows["trains"].to_numpy(zero_copy_only=False), self.lengths
        )

        padded_offsets = bounds(self.lengths + MAX_ORDER - 1)
        doc_starts = padded_offsets[:-1] + MAX_ORDER - 1
        self._padded = np.full(padded_offsets[-1], _START, np.uint64)
        self._padded[concat_ranges(doc_starts, n_words)] = hash_words(words)
        self._padded[doc_starts + n_words] = _END
        self._places = concat_ranges(doc_starts, self.lengths)

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted distinct n-gram hashes and the index of the one ending at each token."""
        return np.unique(
            hash_ngrams(self._padded, self._places - n + 1, n), return_inverse=True
        )

    def counts(
        self, n: int, totals: np.ndarray, delete_own: bool = False
    ) -> np.ndarray:
        """Return the training count of the n-gram ending at each token.

        With ``delete_own``, occurrences in the token's own document are subtracted.
        """
        ngram_idx = self.ngrams(n)[1]
        if not delete_own:
            return totals[ngram_idx]
        doc_ngram_keys = (
            np.repeat(np.arange(len(self.lengths)) * len(totals), self.lengths)
            + ngram_idx
        )
        _, key_idx, in_doc_counts = np.unique(
            doc_ngram_keys, return_inverse=True, return_counts=True
        )
        return totals[ngram_idx] - in_doc_counts[key_idx]

    def contexts(self, counts: Sequence[np.ndarray], n_tokens) -> Iterator[np.ndarray]:
        """For each order n, yield the count of each token's context, the preceding (n-1)-gram."""
        yield np.broadcast_to(n_tokens, self.edges[-1])
        for lower_order_counts in counts[:-1]:
            context_counts = np.roll(lower_order_counts, 1)
            # The start context occurs once per document, so reuse the end token's count.
            context_counts[self.edges[:-1]] = counts[0][self.edges[1:] - 1]
            yield context_counts

    def estimates(self, counts: Sequence[np.ndarray], n_tokens):
        """Return each token's bucket and its maximum-likelihood estimate for every order."""
        buckets = np.zeros(self.edges[-1], np.int32)
        estimates = []
        for order, (count, context_count) in enumerate(
            zip(counts, self.contexts(counts, n_tokens)), 1
        ):
            estimates.append(count / np.maximum(context_count, 1))
            buckets = np.where(
                context_count > 0,
                order * _N_LOG2_BINS + np.frexp(context_count)[1],
                buckets,
            )
        return buckets, estimates

    def per_document(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.edges[:-1])


def _count_ngrams(rows: pa.RecordBatch, n: int) -> tuple[np.ndarray, np.ndarray]:
    tokens = _ShardTokens(rows)
    keys, ngram_idx = tokens.ngrams(n)
    return keys, np.bincount(ngram_idx[tokens.trains], minlength=len(keys))


def _cell_shape(order: int) -> tuple[int, ...]:
    return _N_BUCKETS, *[_N_LOG2_BINS] * order


def _count_held_out_events(
    rows: pa.RecordBatch, *totals: np.ndarray, n_tokens: int
) -> dict:
    """Count training tokens by bucket and by the nearest log2 bin of each held-out estimate.

    Binning covers every token in a histogram of bounded size. Zero estimates go in the last bin.
    """
    tokens = _ShardTokens(rows)
    counts = [
        tokens.counts(n, total, delete_own=True) for n, total in enumerate(totals, 1)
    ]
    n_other_tokens = n_tokens - np.repeat(tokens.lengths, tokens.lengths)
    buckets, estimates = tokens.estimates(counts, n_other_tokens)
    min_prob = 0.5 ** (_N_LOG2_BINS - 1)
    log2_bins = [
        np.rint(-np.log2(estimate[tokens.trains].clip(min_prob, 1))).astype(np.int8)
        for estimate in estimates
    ]
    cells = np.ravel_multi_index(
        [buckets[tokens.trains], *log2_bins], _cell_shape(len(totals))
    )
    return dict(zip(["cell", "n"], np.unique(cells, return_counts=True)))


def fit_mixtures(
    buckets: np.ndarray,
    estimates: np.ndarray,
    n_events: np.ndarray,
    active_mask: np.ndarray,
) -> np.ndarray:
    """Fit each bucket's mixture weights by EM, given one estimate per event and component.

    ``active_mask`` marks the components of each bucket. Each gets a pseudocount of one, so its
    weight stays positive and a bucket without events has uniform weights.
    """
    weights = active_mask / active_mask.sum(axis=1, keepdims=True)
    prev_objective = -np.inf
    while True:
        joint = weights[buckets] * estimates
        marginal = joint.sum(axis=1)
        objective = n_events @ np.log(marginal) + np.log(weights[active_mask]).sum()
        if objective - prev_objective <= _EM_TOLERANCE * max(n_events.sum(), 1):
            return weights
        expected_counts = joint.T * (n_events / marginal)
        smoothed = active_mask + np.transpose(
            [np.bincount(buckets, c, len(active_mask)) for c in expected_counts]
        )
        weights = smoothed / smoothed.sum(axis=1, keepdims=True)
        prev_objective = objective


def _learn_weights(events: DataFrame, order: int, uniform_prob: float) -> np.ndarray:
    histogram = (
        materialise(events.groupBy("cell").agg(F.sum("n").alias("n")))
        .toArrow()
        .sort_by("cell")
    )
    buckets, *log2_bins = np.unravel_index(
        histogram["cell"].to_numpy(), _cell_shape(order)
    )
    estimates = np.column_stack(
        [np.full(len(histogram), uniform_prob), *0.5 ** np.array(log2_bins)]
    )
    active_mask = np.arange(order + 1) <= np.arange(_N_BUCKETS)[:, None] // _N_LOG2_BINS
    return fit_mixtures(buckets, estimates, histogram["n"].to_numpy(), active_mask)


def score_with_ngrams(
    docs: DataFrame,
    trains: Column,
    order: int = MAX_ORDER,
    shard_bytes: int = SHARD_BYTES,
) -> ScoredCorpus:
    """Train an unpruned n-gram model on the rows where ``trains`` is true, and score all rows.

    Tokens are the ASCII-lowercased words split on ASCII whitespace, plus one end token, and are
    compared by 64-bit hashes. All out-of-vocabulary words share one probability. Appends
    ``n_tokens``, ``n_known`` (tokens seen in training), ``score`` (the log10 probability of the
    text) and ``base_score`` (the same under an add-one unigram model). To train on one corpus and
    score another, pass their union.

    A null or empty text contains only the end token. Duplicate rows count each time, and a row
    where ``trains`` is null is only scored. Without training rows every score is 0.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"the order must lie between 1 and {MAX_ORDER}")
    renamed, restore = isolate_passthrough_columns(docs, "text")
    flagged_docs = docs.select("*", coalesce(trains, lit(False))).toDF(
        *renamed.columns, "trains"
    )
    shards = Shards(flagged_docs, shard_bytes)
    counts = [
        shards.aggregate(partial(_count_ngrams, n=n + 1), np.add) for n in range(order)
    ]
    vocab_size, n_tokens = counts[0].census()
    uniform_prob = 1 / (vocab_size + 1)
    events = shards.map(
        partial(_count_held_out_events, n_tokens=n_tokens), "cell long, n long", counts
    )
    weights = _learn_weights(events, order, uniform_prob)

    def score_shard(rows: pa.RecordBatch, *totals: np.ndarray) -> dict:
        tokens = _ShardTokens(rows)
        train_counts = [tokens.counts(n, total) for n, total in enumerate(totals, 1)]
        buckets, estimates = tokens.estimates(train_counts, n_tokens)
        interpolated = sum(
            weight[buckets] * prob
            for weight, prob in zip(weights.T, [uniform_prob, *estimates])
        )
        add_one = (train_counts[0] + 1) / (n_tokens + vocab_size + 1)
        return {
            "n_tokens": tokens.lengths,
            "n_known": tokens.per_document(np.minimum(train_counts[0], 1)),
            "base_score": tokens.per_document(np.log10(add_one)),
            "score": tokens.per_document(np.log10(interpolated)),
        }

    schema = "n_tokens long, n_known long, base_score double, score double"
    scored = shards.with_columns(score_shard, schema, counts)
    scores = restore(scored, "n_tokens", "n_known", "base_score", "score")
    return ScoredCorpus(scores, n_tokens, vocab_size, weights)
