"""Language model scoring with Stupid Backoff (Brants et al., 2007), based on corpus-wide n-gram counts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from morrowatt.llm import arrays
from morrowatt.llm.corpus import MEGABYTE, BlockedRows, select_texts
from morrowatt.llm.counting import hashes_to_keys, compute_corpus_totals, read_totals

# Reserved key that holds the total word count.
WILDCARD_WORD = 0

SCORES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "log10_score": pa.float64(),
        "matches": pa.list_(pa.int64()),
    }
)


def compute_backoff_scores(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
    block_bytes: int = 8 * MEGABYTE,
) -> DataFrame:
    """Score each document in ``docs`` (``doc_id``, ``text``) using the n-gram counts of ``corpus``.

    Without a ``corpus``, scoring is leave-one-out: each document is scored against all *other* rows of ``docs``, since
    it would never back off if its own n-grams were included. Texts are tokenized on ASCII whitespace, and ASCII
    letters are lowercased.

    A word's score is ``count(context, word) / count(context)`` for the longest context (up to ``order - 1`` words) it
    was seen with, multiplied by ``backoff`` for each context word dropped. An out-of-vocabulary word backs off once
    more, to a count of 1. Texts are exploded into n-grams, which are counted in a hash-partitioned table and joined
    back to it (see :mod:`morrowatt.llm.counting`); word scores are then summed per document. N-grams are identified by
    a 56-bit hash and are never pruned.

    Returns ``doc_id``, ``n_words``, ``log10_score``, ``matches`` (the number of words whose longest matching n-gram has
    length 0, 1, ... ``order``) and ``perplexity``. A null or empty text has a score of 0 and a null perplexity. Texts
    are scored in full, duplicate rows are each counted and scored, rows with a null ID are dropped, and other columns
    are ignored. Empty input produces no rows.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError("order must be at least 1, and backoff above 0 and at most 1")
    texts = select_texts(
        docs, F.lit(corpus is None).alias("counted"), F.lit(True).alias("scored")
    )
    if corpus is not None:
        texts = texts.unionByName(
            select_texts(
                corpus, F.lit(True).alias("counted"), F.lit(False).alias("scored")
            )
        )
    blocks = BlockedRows.of_texts(texts, block_bytes)
    totals = compute_corpus_totals(blocks, lambda block: _Ngrams(block, order).counts())
    scores = blocks.map_with(
        totals,
        lambda _, block, key_totals: _Ngrams(block, order).scores(
            read_totals(key_totals), backoff
        ),
        SCORES_SCHEMA,
    )
    return scores.withColumn(
        "perplexity", F.pow(10.0, -F.try_divide("log10_score", "n_words"))
    )


class _Ngrams:
    """The exploded n-grams of one block, dictionary-encoded as indices (``places``) into its distinct ``keys``."""

    def __init__(self, block: pa.Table, order: int):
        arrays.enable_memory_reuse()
        data, bounds = arrays.flatten_bytes(block["text"])
        word_hashes, self.bounds = arrays.word_hashes(arrays.lower_ascii(data), bounds)
        self.block = block
        self.counted = block["counted"].to_numpy()
        self.doc = arrays.segment_ids(self.bounds)
        # One mask per n-gram length, marking the words at which an n-gram of that length ends.
        self.ends = [
            arrays.segment_positions(self.bounds) >= context_length
            for context_length in range(order)
        ]
        keys = np.concatenate([[WILDCARD_WORD], *self._keys(word_hashes)])
        sort_order = np.argsort(keys)
        keys.sort()
        key_bounds = arrays.group_bounds(keys)
        self.keys = keys[key_bounds[:-1]]
        keys[sort_order] = arrays.segment_ids(key_bounds)
        self.places = np.split(
            keys[1:].astype(np.int32),
            np.cumsum([end_mask.sum() for end_mask in self.ends])[:-1],
        )

    def _keys(self, word_hashes: np.ndarray) -> Iterator[np.ndarray]:
        ngram_hashes = np.zeros_like(word_hashes)
        for end_mask in self.ends:
            ngram_hashes = arrays.mix64(np.roll(ngram_hashes, 1) + word_hashes)
            yield hashes_to_keys(ngram_hashes[end_mask])

    def counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct keys and their frequencies in the documents flagged as ``counted``."""
        counts = np.zeros(len(self.keys), np.int64)
        counts[WILDCARD_WORD] = np.diff(self.bounds)[self.counted].sum()
        for end_mask, key_indices in zip(self.ends, self.places):
            counts += np.bincount(
                key_indices[self.counted[self.doc[end_mask]]], minlength=len(counts)
            )
        return self.keys, counts

    def scores(self, totals: np.ndarray, backoff: float) -> pa.Table:
        """Sum the log scores of each document flagged as ``scored``, given the corpus-wide count of each key."""
        n_words = np.diff(self.bounds)
        n_bins = len(self.ends) + 1
        context_counts = np.maximum(totals[WILDCARD_WORD] - n_words * self.counted, 1)[
            self.doc
        ]
        word_scores = 1 / context_counts
        match_lengths = np.zeros(len(self.doc), np.int64)
        for end_mask, key_indices in zip(self.ends, self.places):
            doc_indices = self.doc[end_mask]
            ngram_counts = np.zeros(len(self.doc), np.int64)
            ngram_counts[end_mask] = (
                totals[key_indices]
                - arrays.count_within_segments(
                    key_indices.astype(np.uint64), doc_indices
                )
                * self.counted[doc_indices]
            )
            is_seen = (ngram_counts > 0) & (context_counts > 0)
            word_scores[end_mask] *= backoff
            word_scores[is_seen] = ngram_counts[is_seen] / context_counts[is_seen]
            match_lengths += is_seen
            context_counts = np.roll(ngram_counts, 1)
        log10_scores = np.bincount(self.doc, np.log10(word_scores), len(n_words))
        matches = np.bincount(
            self.doc * n_bins + match_lengths, minlength=len(n_words) * n_bins
        )
        matches = arrays.to_list_array(matches, np.arange(len(n_words) + 1) * n_bins)
        return arrays.make_table(
            SCORES_SCHEMA, self.block["doc_id"], n_words, log10_scores, matches
        ).filter(self.block["scored"])
