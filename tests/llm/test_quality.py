"""Tests for the k-nearest-neighbour quality classifier."""

import numpy as np
import pyarrow as pa
import pytest

from morrowatt.llm.quality import KnnClassifier, compute_term_frequencies
from tests.builders import create_df, rows, values
from tests.llm.samples import EDGE_CASE_TEXTS, corpus, generate_text

LABELS_SCHEMA = "doc_id long, label int"


def generate_labelled_text(seed):
    """Return prose for even seeds and synthetic low-quality text (corrupted prose) for odd seeds."""
    text = generate_text(seed, 40 + seed % 90)
    corrupted_texts = [
        text.upper().replace(" ", "!!! "),
        text.replace(" ", " ~ "),
        f"{text.split()[0]} " * 60,
    ]
    return corrupted_texts[seed % 3] if seed % 2 else text


@pytest.fixture(scope="module")
def model(spark):
    docs = corpus(
        spark, [(doc_id, generate_labelled_text(doc_id)) for doc_id in range(200)]
    )
    return KnnClassifier.fit(
        docs,
        create_df(
            spark, [(doc_id, 1 - doc_id % 2) for doc_id in range(200)], LABELS_SCHEMA
        ),
    )


def test_classifies_unseen_texts(spark, model):
    scores = rows(
        model.score(
            corpus(
                spark,
                [
                    (doc_id, generate_labelled_text(doc_id))
                    for doc_id in range(1000, 1600)
                ],
            )
        )
    )
    assert len(scores) == 600
    assert all((score >= 0.5) == (doc_id % 2 == 0) for doc_id, score in scores)


def test_scores_match_brute_force_cosine_knn(spark, model):
    texts = [
        f"{generate_labelled_text(2 * i)} {generate_labelled_text(2 * i + 1)}"
        for i in range(500, 520)
    ]
    expected = []
    for text in texts:
        latent = compute_term_frequencies(pa.array([text]))[0] @ model.projection
        similarities = model.examples @ latent / np.linalg.norm(latent)
        neighbour_mask = similarities >= sorted(similarities)[-60]
        expected.append(
            np.average(
                model.labels[neighbour_mask], weights=similarities[neighbour_mask]
            )
        )
    assert any(0.1 < score < 0.9 for score in expected)
    result = model.score(corpus(spark, enumerate(texts)), neighbours=60)
    assert values(result, "score", "doc_id") == pytest.approx(expected, abs=1e-5)


def test_scores_edge_case_texts_and_rows(spark, model):
    records = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 300_000)]),
        (50, "twice"),
        (50, "twice"),
        (None, "no id"),
    ]
    scores = values(model.score(corpus(spark, records)), "score", "doc_id")
    assert len(scores) == len(records) - 1 and all(0 <= score <= 1 for score in scores)
    assert scores[:3] == [0.5] * 3 and scores[-3] > 0.5 and scores[-1] == scores[-2]
    assert rows(model.score(corpus(spark, []))) == []


def test_includes_tied_neighbours_and_ignores_invalid_labels(spark):
    docs = corpus(spark, [(doc_id, "all the same") for doc_id in (1, 1, 2, 3, 4, 5, 6)])
    labels = create_df(
        spark,
        [(1, 1), (2, 0), (3, 0), (4, 0), (4, 1), (5, None), (6, 7), (None, 1), (99, 1)],
        LABELS_SCHEMA,
    )
    model = KnnClassifier.fit(docs, labels)
    assert model.labels.tolist() == [1, 0, 0, 0.5]
    assert values(model.score(docs, neighbours=1), "score", "doc_id") == pytest.approx(
        [0.375] * 7
    )


def test_fit_respects_max_examples_and_handles_empty_labels(spark):
    docs = corpus(
        spark, [(doc_id, generate_labelled_text(doc_id)) for doc_id in range(30)]
    )
    labels = create_df(spark, [(doc_id, 1) for doc_id in range(3000)], LABELS_SCHEMA)
    assert len(KnnClassifier.fit(docs, labels, max_examples=10).examples) == 10
    assert set(
        values(KnnClassifier.fit(docs, labels.limit(0)).score(docs), "score", "doc_id")
    ) == {0.5}
