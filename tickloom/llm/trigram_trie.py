"""A trigram model shard, stored as an Elias-Fano encoded trie with quantised probabilities.

For a trigram (w1, w2, w3), the first level holds w2, the last word of the context. Under each w2,
the bigram level lists its successors w3, and the context level lists its predecessors w1. The
trigram level lists the successors of each context (w1, w2), storing w3 as its rank among the
successors of w2, which is much smaller than its word id. See Pibiri and Venturini, "Efficient data
structures for massive n-gram datasets".

Probabilities use interpolated Kneser-Ney smoothing and are stored in back-off form.
"""

from collections.abc import Callable
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from tickloom.llm.arrays import lengths_to_offsets, factorize_keys, find_run_offsets
from tickloom.llm.elias_fano import EliasFano
from tickloom.llm.files import open_memory_mapped, publishing

_DISCOUNT_RANGE = (0.1, 0.95)


class Trigrams(NamedTuple):
    """Distinct trigrams, sorted into the levels of the trie.

    `lasts` holds the distinct w2 ids. `bigrams` and `contexts` have two rows each: an index into
    `lasts`, and the id of w3 or w1 respectively. `trigrams` holds context and bigram indices.
    """

    lasts: np.ndarray
    bigrams: np.ndarray
    contexts: np.ndarray
    trigrams: np.ndarray

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word ids (w1, w2, w3) of each trigram."""
        context_idx, bigram_idx = self.trigrams
        w2_idx, w1 = self.contexts[:, context_idx]
        return w1, self.lasts[w2_idx], self.bigrams[1][bigram_idx]

    def continuations(self) -> np.ndarray:
        """Return each bigram's continuation count: the number of distinct words that precede it."""
        return np.bincount(self.trigrams[1], minlength=self.bigrams.shape[1])

    def with_bigrams(self, w2: np.ndarray, w3: np.ndarray) -> tuple[Self, np.ndarray]:
        """Return a copy with the given bigrams merged in, and their indices in the bigram level."""
        distinct_w2, w2_idx = factorize_keys(np.append(self.lasts, w2))
        existing_idx, added_idx = np.split(w2_idx, [len(self.lasts)])
        bigrams, bigram_idx = _distinct_pairs(
            np.append(existing_idx[self.bigrams[0]], added_idx),
            np.append(self.bigrams[1], w3),
        )
        contexts = np.stack([existing_idx[self.contexts[0]], self.contexts[1]])
        trigrams = np.stack([self.trigrams[0], bigram_idx[self.trigrams[1]]])
        return (
            type(self)(distinct_w2, bigrams, contexts, trigrams),
            bigram_idx[self.bigrams.shape[1] :],
        )


def sort_trigrams(
    w1: np.ndarray, w2: np.ndarray, w3: np.ndarray
) -> tuple[Trigrams, np.ndarray]:
    """Sort and deduplicate trigrams, returning the result and each input trigram's index in it."""
    distinct_w2, w2_idx = factorize_keys(w2)
    bigrams, bigram_idx = _distinct_pairs(w2_idx, w3)
    contexts, context_idx = _distinct_pairs(w2_idx, w1)
    trigrams, trigram_idx = _distinct_pairs(context_idx, bigram_idx)
    return Trigrams(distinct_w2, bigrams, contexts, trigrams), trigram_idx


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    bits = int(second.max(initial=0)).bit_length()
    distinct, inverse_idx = factorize_keys(first << bits | second)
    return np.stack([distinct >> bits, distinct & (1 << bits) - 1]), inverse_idx


class NgramCounts(NamedTuple):
    """N-gram `counts` for one order, with per-context `totals` and distinct successor counts (`kinds`)."""

    counts: np.ndarray
    totals: np.ndarray
    kinds: np.ndarray

    @classmethod
    def of(cls, context_idx: np.ndarray, counts: np.ndarray) -> Self:
        return cls(counts, np.bincount(context_idx, counts), np.bincount(context_idx))


class Smoothing(NamedTuple):
    """Statistics that all shards must share to discount and quantise one n-gram order consistently.

    `once` and `twice` are the numbers of n-grams with a count of 1 and 2. `largest_total` and
    `largest_mean` are the maximum total and mean successor counts over all contexts.
    """

    once: float
    twice: float
    largest_total: float
    largest_mean: float

    @classmethod
    def of(cls, ngram_counts: NgramCounts) -> Self:
        counts, totals, num_successors = ngram_counts
        means = totals / np.maximum(num_successors, 1)
        singletons = np.count_nonzero(counts == 1)
        doubletons = np.count_nonzero(counts == 2)
        return cls(singletons, doubletons, totals.max(initial=1), means.max(initial=1))

    @classmethod
    def combined(cls, parts: np.ndarray) -> Self:
        """Merge partial statistics, given one row per disjoint set of contexts."""
        return cls(*parts[:, :2].sum(axis=0), *parts[:, 2:].max(axis=0))

    @property
    def discount(self) -> float:
        return np.clip(self.once / max(self.once + 2 * self.twice, 1), *_DISCOUNT_RANGE)

    @property
    def least_weight(self) -> float:
        return self.discount / self.largest_mean

    @property
    def least_probability(self) -> float:
        return (1 - self.discount) / self.largest_total

    def interpolated(
        self,
        context_idx: np.ndarray,
        ngram_counts: NgramCounts,
        lower_order_probs: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's interpolated probability and each context's back-off weight."""
        counts, totals, num_successors = ngram_counts
        weights = self.discount * num_successors / totals
        discounted = (counts - self.discount) / totals[context_idx]
        return discounted + weights[context_idx] * lower_order_probs, weights


class TrieLevel(NamedTuple):
    """One trie level, with nodes grouped by parent and one quantised value per node.

    `pointers` holds the start offset of each parent's children. `keys` is made monotonic by
    offsetting each parent's child ids by the last preceding key.
    """

    pointers: EliasFano
    keys: EliasFano
    codes: np.ndarray
    codebook: np.ndarray

    @classmethod
    def build(
        cls,
        parents: np.ndarray,
        children: np.ndarray,
        values: np.ndarray,
        min_value: float,
    ) -> Self:
        """Build a level from sorted, distinct (parent, child) pairs that cover every parent.

        `values` must be between `min_value` and 1, and are stored as quantised logarithms.
        """
        pointers = find_run_offsets(parents)
        bases = lengths_to_offsets(children[pointers[1:] - 1] + 1)
        keys = np.concatenate([[0], bases[parents] + children + 1])
        log_min = np.log10(min_value)
        codes = np.rint(np.log10(values) * (255 / log_min)).astype(np.uint8)
        codebook = np.linspace(0, log_min, 256)
        return cls(EliasFano.encode(pointers), EliasFano.encode(keys), codes, codebook)

    def find(
        self, parents: np.ndarray, children: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each child's node index and rank among its siblings, or -1 for both if missing."""
        nodes, ranks = np.full((2, len(parents)), -1)
        valid_idx = np.flatnonzero(
            (parents >= 0) & (children >= 0) & bool(len(self.codes))
        )
        run_offsets = find_run_offsets(parents[valid_idx])
        run_lengths = np.diff(run_offsets)
        parents = parents[valid_idx[run_offsets[:-1]]]
        begin = self.pointers.at(parents)
        end = self.pointers.at(parents + 1)
        bases = self.keys.at(begin).repeat(run_lengths)
        key_idx, found = self.keys.successor(bases + children[valid_idx] + 1)
        found = np.flatnonzero(found & (key_idx <= end.repeat(run_lengths)))
        nodes[valid_idx[found]] = key_idx[found] - 1
        ranks[valid_idx[found]] = key_idx[found] - 1 - begin.repeat(run_lengths)[found]
        return nodes, ranks

    def values(self, nodes: np.ndarray, default: np.ndarray | float) -> np.ndarray:
        """Return each node's decoded log10 value, or `default` for missing nodes."""
        if not len(self.codes):
            return np.broadcast_to(default, nodes.shape)
        return np.where(nodes >= 0, self.codebook[self.codes[nodes]], default)


class Trie(NamedTuple):
    """Trigram trie with log10 back-off weights in `lasts` and `contexts`, and log10 probabilities
    in `bigrams` and `trigrams`.
    """

    lasts: TrieLevel
    bigrams: TrieLevel
    contexts: TrieLevel
    trigrams: TrieLevel

    @classmethod
    def estimate(
        cls,
        ngrams: Trigrams,
        counts: np.ndarray,
        unigram_prob: Callable[[np.ndarray], np.ndarray],
    ) -> Self:
        """Estimate a smoothed model from trigram `counts`, backing off to `unigram_prob(word_ids)`."""
        bigram_counts = NgramCounts.of(ngrams.bigrams[0], ngrams.continuations())
        ngram_counts = bigram_counts, NgramCounts.of(ngrams.trigrams[0], counts)
        return cls.of_shard(
            ngrams, ngram_counts, tuple(map(Smoothing.of, ngram_counts)), unigram_prob
        )

    @classmethod
    def of_shard(
        cls,
        ngrams: Trigrams,
        ngram_counts: tuple[NgramCounts, NgramCounts],
        smoothing: tuple[Smoothing, Smoothing],
        unigram_prob: Callable[[np.ndarray], np.ndarray],
    ) -> Self:
        """Estimate one shard of a model from global bigram and trigram statistics."""
        (w2_idx, w3), (context_idx, bigram_idx) = ngrams.bigrams, ngrams.trigrams
        (bigram_counts, trigram_counts), (bigram_stats, trigram_stats) = (
            ngram_counts,
            smoothing,
        )
        bigram_probs, w2_weights = bigram_stats.interpolated(
            w2_idx, bigram_counts, unigram_prob(w3)
        )
        trigram_probs, context_weights = trigram_stats.interpolated(
            context_idx, trigram_counts, bigram_probs[bigram_idx]
        )
        ranks = bigram_idx - find_run_offsets(w2_idx)[w2_idx[bigram_idx]]
        return cls(
            TrieLevel.build(
                np.zeros_like(ngrams.lasts),
                ngrams.lasts,
                w2_weights,
                bigram_stats.least_weight,
            ),
            TrieLevel.build(w2_idx, w3, bigram_probs, bigram_stats.least_probability),
            TrieLevel.build(
                *ngrams.contexts, context_weights, trigram_stats.least_weight
            ),
            TrieLevel.build(
                context_idx, ranks, trigram_probs, trigram_stats.least_probability
            ),
        )

    def log_probabilities(
        self, ngrams: Trigrams, unigram_prob: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Return log10 P(w3 | w1, w2) for each trigram."""
        return np.add(*self.log_factors(ngrams, unigram_prob))

    def log_factors(
        self, ngrams: Trigrams, unigram_prob: Callable[[np.ndarray], np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return, per trigram, log10 P(w3 | w2) and the additive adjustment for conditioning on w1.

        The first term is valid in a shard that covers the bigram, the second in the context's shard.
        """
        (w2_idx, w3), (context_idx, bigram_idx) = ngrams.bigrams, ngrams.trigrams
        w2_nodes, _ = self.lasts.find(np.zeros_like(ngrams.lasts), ngrams.lasts)
        bigram_nodes, ranks = self.bigrams.find(w2_nodes[w2_idx], w3)
        context_nodes, _ = self.contexts.find(
            w2_nodes[ngrams.contexts[0]], ngrams.contexts[1]
        )
        trigram_nodes, _ = self.trigrams.find(
            context_nodes[context_idx], ranks[bigram_idx]
        )
        backoff_log_probs = self.lasts.values(w2_nodes, 0.0)[w2_idx] + np.log10(
            unigram_prob(w3)
        )
        bigram_log_probs = self.bigrams.values(bigram_nodes, backoff_log_probs)[
            bigram_idx
        ]
        log_weights = self.contexts.values(context_nodes, 0.0)[context_idx]
        log_ratios = self.trigrams.values(trigram_nodes, 0.0) - bigram_log_probs
        return bigram_log_probs, np.where(trigram_nodes >= 0, log_ratios, log_weights)

    def save(self, path: str) -> None:
        """Write an uncompressed Arrow file with one batch per level."""
        batches = [
            pa.record_batch(
                [
                    pa.LargeListArray.from_arrays([0, len(array)], array)
                    for array in arrays
                ],
                names=TrieLevel._fields,
            )
            for arrays in (
                (level.pointers.words, level.keys.words, *level[2:]) for level in self
            )
        ]
        with publishing(path) as stream, pa.ipc.new_file(
            stream, batches[0].schema
        ) as writer:
            for batch in batches:
                writer.write_batch(batch)

    @classmethod
    def load(cls, path: str) -> Self:
        """Memory-map a saved trie so its levels can be searched without copying."""
        reader = pa.ipc.open_file(open_memory_mapped(path))
        levels = []
        for batch_idx in range(reader.num_record_batches):
            pointers, keys, *rest = (
                column.values.to_numpy() for column in reader.get_batch(batch_idx)
            )
            levels.append(TrieLevel(EliasFano(pointers), EliasFano(keys), *rest))
        return cls(*levels)
