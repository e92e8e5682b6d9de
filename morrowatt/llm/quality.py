"""Document quality scoring with a k-nearest-neighbours classifier in a latent semantic (LSA) space."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from morrowatt.llm import arrays
from morrowatt.llm.corpus import broadcast_model, map_text_batches, select_texts

# Character classes for word shape features. Lower-case letters and non-ASCII bytes fall into an extra default class.
CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    string.punctuation,
    ".,;:'\"()-",
)
N_CHARACTER_CLASSES = len(CHARACTER_CLASSES) + 1
N_LOG_BUCKETS = 8
N_WORD_BUCKETS = 256
# Word identity is down-weighted because it is a weaker quality signal than word shape.
WORD_WEIGHT = 0.3
COSINE_BLOCK_SIZE = 256
NEUTRAL_SCORE = 0.5

TERMS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "label": pa.float64(), "terms": pa.binary()}
)
SCORES_SCHEMA = pa.schema({"doc_id": pa.int64(), "score": pa.float64()})


@dataclass(frozen=True)
class KnnClassifier:
    """A k-NN model holding a term-to-latent-space projection and the labelled examples as unit vectors in that space."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        dimensions: int = 48,
        max_examples: int = 8192,
    ) -> KnnClassifier:
        """Train on the ``docs`` (``doc_id``, ``text``) that are labelled 0 or 1 in ``labels`` (``doc_id``, ``label``).

        At most ``max_examples`` documents, sampled by id hash, are collected to the driver and later broadcast. The
        top ``dimensions`` singular vectors of their TF-IDF matrix span the latent space. Null and other label values
        are ignored, and multiple labels for the same document are averaged.
        """
        mean_labels = (
            labels.filter(F.col("label").isin(0, 1))
            .groupBy("doc_id")
            .agg(F.avg("label").alias("label"))
        )
        texts = select_texts(docs)
        sampled_labels = (
            mean_labels.join(texts, "doc_id", "left_semi")
            .orderBy(F.xxhash64("doc_id"), "doc_id")
            .limit(max_examples)
        )

        def featurize_batch(batch: pa.RecordBatch) -> pa.Table:
            terms = [row.tobytes() for row in compute_term_frequencies(batch["text"])]
            return arrays.make_table(
                TERMS_SCHEMA, batch["doc_id"], batch["label"], terms
            )

        features = map_text_batches(
            texts.join(F.broadcast(sampled_labels), "doc_id"),
            featurize_batch,
            TERMS_SCHEMA,
        )
        sample = sorted(
            features.groupBy("doc_id", "label")
            .agg(F.max("terms").alias("terms"))
            .collect()
        )
        if not sample:
            return cls(
                np.zeros((0, 0), np.float32), np.zeros((0, 0), np.float32), np.zeros(0)
            )
        tf = np.stack([np.frombuffer(row.terms, np.float32) for row in sample])
        idf = 1 + np.log(
            (1 + len(tf)) / (1 + np.count_nonzero(tf, axis=0)), dtype=np.float32
        )
        tfidf = _l2_normalize(tf * idf)
        _, eigenvectors = np.linalg.eigh((tfidf.T @ tfidf).astype(np.float64))
        projection = (
            idf[:, None] * eigenvectors[:, -min(dimensions, len(tf)) :]
        ).astype(np.float32)
        return cls(
            projection,
            _l2_normalize(tf @ projection),
            np.array([row.label for row in sample]),
        )

    def score(self, docs: DataFrame, neighbours: int = 15) -> DataFrame:
        """Return ``doc_id`` and ``score``, the mean label of the nearest examples weighted by cosine similarity.

        The search is brute force and selects the top ``neighbours`` examples, including ties at the cutoff. A text with
        no similar example, such as a null or empty one, gets the mean training label. If the model has no examples,
        every text scores 0.5. Long texts are not truncated, and duplicate rows are each scored. Rows with a null id are
        dropped, other columns are ignored, and empty input yields an empty result.
        """
        model = broadcast_model(docs.sparkSession, self)

        def score_batch(batch: pa.RecordBatch) -> pa.Table:
            blocks = (
                batch["text"].slice(offset, COSINE_BLOCK_SIZE)
                for offset in range(0, len(batch), COSINE_BLOCK_SIZE)
            )
            scores = np.concatenate(
                [model.value.vote(block, neighbours) for block in blocks]
            )
            return arrays.make_table(SCORES_SCHEMA, batch["doc_id"], scores)

        return map_text_batches(select_texts(docs), score_batch, SCORES_SCHEMA)

    def vote(self, texts: pa.Array, neighbours: int) -> np.ndarray:
        """Score a block of texts by a similarity-weighted vote of their nearest examples."""
        if not len(self.labels):
            return np.full(len(texts), NEUTRAL_SCORE)
        similarities = (
            _l2_normalize(compute_term_frequencies(texts) @ self.projection)
            @ self.examples.T
        )
        kth = -min(neighbours, len(self.labels))
        thresholds = np.maximum(
            np.partition(similarities, kth, axis=1)[:, kth], np.finfo(np.float32).eps
        )
        doc_idx, example_idx = np.divmod(
            np.flatnonzero(similarities >= thresholds[:, None]), len(self.labels)
        )
        weights = similarities[doc_idx, example_idx]
        votes, weight_sums = (
            np.bincount(doc_idx, values, len(texts))
            for values in (weights * self.labels[example_idx], weights)
        )
        return np.divide(
            votes,
            weight_sums,
            out=np.full(len(texts), self.labels.mean()),
            where=weight_sums > 0,
        )


def compute_term_frequencies(texts: pa.Array) -> np.ndarray:
    """Return a document-term matrix of square-rooted relative term frequencies, weighted by feature group."""
    data, bounds = arrays.flatten_bytes(texts)
    starts, stops, word_bounds = arrays.find_words(data, bounds)
    doc_idx = arrays.segment_ids(word_bounds)
    n_words = np.maximum(np.diff(word_bounds), 1)
    features = []
    for term_ids, n_terms, weight in _extract_terms(data, starts, stops, doc_idx):
        counts = np.bincount(
            doc_idx * n_terms + term_ids, minlength=len(texts) * n_terms
        ).reshape(-1, n_terms)
        features.append(weight * np.sqrt(counts / n_words[:, None], dtype=np.float32))
    return np.hstack(features)


def _extract_terms(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray, doc_idx: np.ndarray
) -> Iterator[tuple[np.ndarray, int, float]]:
    """Yield the per-word term ids, vocabulary size and weight of each feature group.

    The groups are word hash, word shape, word length, distance to the word's previous occurrence, and line length.
    """
    word_hashes = arrays.hash_slices(arrays.lower_ascii(data), starts, stops)
    yield (word_hashes % N_WORD_BUCKETS).astype(np.int64), N_WORD_BUCKETS, WORD_WEIGHT

    class_by_byte = np.zeros(256, np.int64)
    for class_id, characters in enumerate(CHARACTER_CLASSES, 1):
        class_by_byte[list(characters.encode())] = class_id
    first, middle, last = (
        class_by_byte[data[offsets]]
        for offsets in (starts, (starts + stops) // 2, stops - 1)
    )
    yield (
        first * N_CHARACTER_CLASSES + middle
    ) * N_CHARACTER_CLASSES + last, N_CHARACTER_CLASSES**3, 1.0
    yield _log_bucket(stops - starts), N_LOG_BUCKETS, 1.0

    # Pack each word's position into the low bits so that a single sort orders by word hash, then by position.
    position_bits = len(word_hashes).bit_length()
    sorted_keys = np.sort(
        word_hashes << np.uint64(position_bits)
        | np.arange(len(word_hashes), dtype=np.uint64)
    ).view(np.int64)
    word_keys = sorted_keys >> position_bits
    positions = sorted_keys & ((1 << position_bits) - 1)
    repeat_distances = np.zeros(len(word_hashes), np.int64)
    repeat_distances[positions[1:]] = np.diff(positions) * (
        (np.diff(word_keys) == 0) & (np.diff(doc_idx[positions]) == 0)
    )
    yield _log_bucket(repeat_distances), N_LOG_BUCKETS, 1.0

    words_per_line = np.diff(
        arrays.group_bounds(
            np.searchsorted(np.flatnonzero(data == ord("\n")), starts) + doc_idx
        )
    )
    yield np.repeat(
        _log_bucket(words_per_line), words_per_line
    ), N_LOG_BUCKETS, WORD_WEIGHT


def _log_bucket(values: np.ndarray) -> np.ndarray:
    """Bucket each value by its bit length, capped at the last bucket."""
    return np.minimum(np.frexp(values)[1], N_LOG_BUCKETS - 1)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), np.finfo(np.float32).tiny
    )
