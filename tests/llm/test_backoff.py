"""Tests for backoff language-model scores and their count table against brute-force references."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from morrowatt.llm import arrays
from morrowatt.llm.backoff import compute_backoff_scores
from morrowatt.llm.corpus import BlockedRows
from morrowatt.llm.counting import hashes_to_keys, compute_corpus_totals, read_totals
from tests.builders import create_df, rows
from tests.llm.samples import EDGE_CASE_TEXTS, corpus, generate_text


def words_of(text):
    return tuple((text or "").encode().lower().split())


def count_ngrams(texts, order):
    counts = Counter()
    for words in map(words_of, texts):
        counts[()] += len(words)
        counts.update(
            words[start : start + n]
            for n in range(1, order + 1)
            for start in range(len(words) - n + 1)
        )
    return counts


def reference_backoff_score(text, counts, order):
    def score_ngram(ngram):
        if not ngram:
            return 1 / max(counts[()], 1), 0
        if counts[ngram]:
            return counts[ngram] / counts[ngram[:-1]], len(ngram)
        lower_order_score, length = score_ngram(ngram[1:])
        return 0.4 * lower_order_score, length

    words = words_of(text)
    word_scores = [
        score_ngram(words[max(0, stop - order) : stop])
        for stop in range(1, len(words) + 1)
    ]
    matches = [sum(length == n for _, length in word_scores) for n in range(order + 1)]
    return (
        len(words),
        pytest.approx(sum(math.log10(value) for value, _ in word_scores)),
        matches,
    )


def generate_sample_texts(seed):
    rng = random.Random(seed)
    vocabulary = ["the", "The", *generate_text(0, 25).split()]
    texts = [
        " ".join(rng.choices(vocabulary, k=rng.randint(1, 120))) for _ in range(40)
    ]
    return [
        *texts,
        *texts[:3],
        *EDGE_CASE_TEXTS,
        "the " * 5000,
        generate_text(seed, 20_000),
    ]


@pytest.mark.parametrize("order", [1, 3, 5])
def test_scores_use_leave_one_out_counts(spark, order):
    records = sorted(
        [*enumerate(generate_sample_texts(1)), (0, generate_sample_texts(1)[0])],
        key=lambda record: record[0],
    )
    corpus_counts = count_ngrams([text for _, text in records], order)
    expected = [
        (
            n,
            *reference_backoff_score(
                text, corpus_counts - count_ngrams([text], order), order
            ),
        )
        for n, text in records
    ]
    result = compute_backoff_scores(
        corpus(spark, [*records, (None, "the the")]), order=order
    )
    assert rows(result.drop("perplexity")) == expected


def test_scores_against_separate_training_corpus(spark):
    eval_texts = generate_sample_texts(2)
    train_texts = generate_sample_texts(3)
    result = compute_backoff_scores(
        corpus(spark, enumerate(eval_texts)), corpus(spark, enumerate(train_texts))
    )
    counts = count_ngrams(train_texts, 3)
    assert rows(result.drop("perplexity")) == [
        (n, *reference_backoff_score(text, counts, 3))
        for n, text in enumerate(eval_texts)
    ]


def test_score_matches_hand_computed_value(spark):
    train_df = corpus(spark, [(1, "a b c"), (2, "a b d c e")])
    scored_row, null_text_row = rows(
        compute_backoff_scores(
            corpus(spark, [(7, "A b c e a new"), (8, None)]), train_df
        )
    )
    product = 2 / 8 * 2 / 2 * 1 / 2 * (0.4 * 1 / 2) * (0.4**2 * 2 / 8) * (0.4**3 / 8)
    assert scored_row == (
        7,
        6,
        pytest.approx(math.log10(product)),
        [1, 2, 2, 1],
        pytest.approx(product ** (-1 / 6)),
    )
    assert null_text_row == (8, 0, 0.0, [0, 0, 0, 0], None)


def test_empty_tables(spark):
    assert rows(compute_backoff_scores(corpus(spark, []))) == []
    assert rows(
        compute_backoff_scores(corpus(spark, [(1, "a b")]), corpus(spark, [])),
        "matches",
    ) == [([2, 0, 0, 0],)]


@pytest.mark.parametrize("fan_out", [2, 3, 100])
def test_totals_are_independent_of_fan_out(spark, fan_out):
    rng = random.Random(0)
    records = [
        (rng.choice([0, 1, 2, 4, 5, 6]), rng.choice([0, rng.randrange(300)]))
        for _ in range(2000)
    ]
    blocks = BlockedRows.deal(create_df(spark, records, "block int, value long"), 7)
    schema = pa.schema({"value": pa.int64(), "total": pa.int64()})

    def compute_keys(block):
        return hashes_to_keys(arrays.mix64(block["value"].to_numpy().view(np.uint64)))

    def join_totals(_, block, totals):
        return arrays.make_table(
            schema,
            block["value"],
            read_totals(totals)[np.unique_inverse(compute_keys(block))[1]],
        )

    totals = compute_corpus_totals(
        blocks,
        lambda block: np.unique(compute_keys(block), return_counts=True),
        fan_out,
    )
    counts = Counter(value for _, value in records)
    assert rows(blocks.map_with(totals, join_totals, schema)) == sorted(
        (value, counts[value]) for _, value in records
    )


def test_word_hashes_are_distinct_and_position_independent():
    words = [
        b"a" * size + suffix
        for size in range(1, 140)
        for suffix in (b"", b"\x00", b"b")
    ]
    hashes, _ = arrays.word_hashes(
        *arrays.flatten_bytes(pa.array([b" ".join(words), b"\n".join(words)]))
    )
    assert len(set(hashes)) == len(words)
    assert hashes[: len(words)].tolist() == hashes[len(words) :].tolist()
