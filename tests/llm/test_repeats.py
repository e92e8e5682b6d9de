"""Test passage- and byte-level deduplication against brute force, and the suffix array against a naive sort."""

import os
import random

import numpy as np
import pytest

from morrowatt.llm import arrays
from morrowatt.llm.repeats import winnow
from morrowatt.llm.substrings import remove_repeated_passages
from morrowatt.llm.suffix_array import (
    build_lcp_array,
    remove_repeated_bytes,
    build_suffix_array,
    append_terminators,
)
from tests.builders import rows
from tests.llm.samples import corpus, generate_text, generate_texts_with_duplicates


def reference_remove_repeats(sequences, window, within_documents):
    """Remove repeats by brute force, yielding each sequence's ID, length, removed count, removed spans and kept symbols."""
    first_seen = {}
    for doc_id, symbols in sorted(sequences):
        removed = [False] * len(symbols)
        for start in range(len(symbols) - window + 1):
            ngram = tuple(symbols[start : start + window])
            if ngram in first_seen and (within_documents or first_seen[ngram] < doc_id):
                removed[start : start + window] = [True] * window
            first_seen.setdefault(ngram, doc_id)
        boundaries = [
            i
            for i, (a, b) in enumerate(zip([False, *removed], [*removed, False]))
            if a != b
        ]
        spans = [
            {"start": start, "stop": stop}
            for start, stop in zip(boundaries[::2], boundaries[1::2])
        ]
        yield doc_id, len(symbols), sum(removed), spans, [
            s for s, is_removed in zip(symbols, removed) if not is_removed
        ]


def reference_remove_repeated_passages(records, window):
    words = [(doc_id, (text or "").encode().split()) for doc_id, text in records]
    return [
        (*metadata, b" ".join(kept).decode())
        for *metadata, kept in reference_remove_repeats(words, window, False)
    ]


def reference_remove_repeated_bytes(records, window):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in records]
    return [
        (*metadata, bytes(kept))
        for *metadata, kept in reference_remove_repeats(encoded, window, True)
    ]


@pytest.mark.parametrize(
    ("window", "anchor_load"), [(50, 2048), (50, 3), (7, 5), (1, 10)]
)
def test_passage_dedup_matches_brute_force_regardless_of_anchor_salting(
    spark, window, anchor_load
):
    records = generate_texts_with_duplicates(window + anchor_load)
    result = remove_repeated_passages(corpus(spark, records), window, anchor_load)
    assert rows(result) == reference_remove_repeated_passages(records, window)


@pytest.mark.parametrize(
    ("window", "anchor_load"), [(100, 2048), (100, 3), (13, 5), (1, 10)]
)
def test_byte_dedup_matches_brute_force_regardless_of_anchor_salting(
    spark, window, anchor_load
):
    records = generate_texts_with_duplicates(window + anchor_load)
    result = remove_repeated_bytes(
        corpus(spark, records), window, anchor_load=anchor_load
    )
    assert rows(result) == reference_remove_repeated_bytes(records, window)


def test_byte_dedup_handles_more_blocks_than_partitions(spark, monkeypatch):
    monkeypatch.setattr("morrowatt.llm.corpus.MAX_PARTITIONS", 3)
    records = generate_texts_with_duplicates(0)
    assert rows(
        remove_repeated_bytes(corpus(spark, records), block_bytes=2000)
    ) == reference_remove_repeated_bytes(records, 100)


def test_passage_dedup_requires_50_words_matching_an_earlier_document(spark):
    words = [f"w{i}" for i in range(50)]
    records = [
        (1, " ".join(words * 2)),
        (2, " ".join(words[:49])),
        (3, " ".join(["a", *words, "z"])),
    ]
    result = rows(
        remove_repeated_passages(corpus(spark, records)), "doc_id", "n_removed", "kept"
    )
    assert [row[:2] for row in result] == [(1, 0), (2, 0), (3, 50)]
    assert result[2][2] == "a z"


def test_byte_dedup_requires_100_byte_match_not_spanning_documents(spark):
    text = generate_text(1, 100).encode("ascii", "ignore").decode()[:200]
    records = [
        (1, text[:60]),
        (2, text[60:120]),
        (3, text),
        (4, text[:99]),
        (5, f"<{text[:100]}>"),
        (6, "a" * 101),
    ]
    result = rows(
        remove_repeated_bytes(corpus(spark, records)), "doc_id", "n_removed", "kept"
    )
    assert [row[1] for row in result] == [0, 0, 0, 0, 100, 100]
    assert [row[2] for row in result[4:]] == [b"<>", b"a"]


def test_finds_duplicates_at_end_of_long_texts(spark):
    long_text = generate_text(1, 90_000)
    records = [
        (1, long_text),
        (2, f"{generate_text(2, 70_000)} {long_text[-2000:]}"),
        (3, long_text),
    ]
    assert rows(
        remove_repeated_passages(corpus(spark, records))
    ) == reference_remove_repeated_passages(records, 50)
    removed_counts = [
        row[1]
        for row in rows(
            remove_repeated_bytes(corpus(spark, records)), "doc_id", "n_removed"
        )
    ]
    assert removed_counts[0] == 0 and removed_counts[2] == len(long_text.encode())
    assert removed_counts[1] - len(long_text[-2000:].encode()) in range(10)


def test_handles_duplicate_and_null_doc_ids(spark):
    text = generate_text(1, 60)
    docs = corpus(spark, [(None, text), (4, text), (4, text), (5, text)])
    assert rows(remove_repeated_passages(docs), "doc_id", "n_removed") == [
        (4, 0),
        (4, 0),
        (5, 60),
    ]
    assert rows(remove_repeated_bytes(docs), "doc_id", "kept") == [
        (4, b""),
        (4, text.encode()),
        (5, b""),
    ]


@pytest.mark.parametrize("operator", [remove_repeated_passages, remove_repeated_bytes])
def test_handles_empty_corpus_and_null_or_empty_text(spark, operator):
    assert rows(operator(corpus(spark, []))) == []
    assert rows(
        operator(corpus(spark, [(1, None), (2, "")])), "doc_id", "n_removed"
    ) == [(1, 0), (2, 0)]


def test_whole_characters_option_removes_partial_utf8_sequences(spark):
    shared_text = generate_text(1, 40)
    docs = corpus(spark, [(1, f"aé{shared_text}😀"), (2, f"bũ{shared_text}😁c")])
    assert rows(remove_repeated_bytes(docs), "doc_id", "kept")[1] == (2, b"b\xc5\x81c")
    assert rows(remove_repeated_bytes(docs, whole_characters=True), "doc_id", "kept")[
        1
    ] == (2, b"bc")


def test_byte_dedup_shuffles_texts_once(spark, tmp_path):
    corpus(spark, generate_texts_with_duplicates(0)).write.parquet(
        str(tmp_path / "docs")
    )
    result = remove_repeated_bytes(spark.read.parquet(str(tmp_path / "docs")))
    result.collect()
    plan = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert plan.count("FileScan") == 1 and plan.count("ReusedExchange") == 2


@pytest.mark.parametrize(
    "alphabet",
    [b"a", b"ab", b"\x00\xff", bytes(range(256))],
    ids=["1", "2", "ends", "all"],
)
def test_suffix_and_lcp_arrays_match_naive_sort(alphabet):
    rng = random.Random(0)
    for _ in range(25):
        strings = [
            bytes(rng.choices(alphabet, k=rng.randint(1, 40)))
            for _ in range(rng.randint(1, 6))
        ]
        suffixes = [
            string[start:] for string in strings for start in range(len(string) + 1)
        ]
        text = append_terminators(
            np.frombuffer(b"".join(strings), np.uint8),
            arrays.bounds_from_sizes(list(map(len, strings))),
        )
        suffix_array = build_suffix_array(text)
        assert suffix_array.tolist() == sorted(
            range(len(suffixes)), key=suffixes.__getitem__
        )
        expected_lcp = [
            len(os.path.commonprefix([suffixes[a], suffixes[b]]))
            for a, b in zip(suffix_array, suffix_array[1:])
        ]
        assert build_lcp_array(text, suffix_array).tolist() == [0, *expected_lcp]


def test_suffix_array_handles_long_repeats_and_trailing_zero_bytes():
    passage = generate_text(1, 30).encode()
    strings = [
        passage,
        b"<" + passage,
        passage,
        passage[:90] + b"!",
        b"ab" * 70,
        b"ab\0\0",
        b"ab",
        b"ab\0",
        b"ab",
    ]
    suffixes = [
        string[start:] for string in strings for start in range(len(string) + 1)
    ]
    text = append_terminators(
        np.frombuffer(b"".join(strings), np.uint8),
        arrays.bounds_from_sizes(list(map(len, strings))),
    )
    suffix_array = build_suffix_array(text)
    assert suffix_array.tolist() == sorted(
        range(len(suffixes)), key=suffixes.__getitem__
    )
    expected_lcp = [
        len(os.path.commonprefix([suffixes[a], suffixes[b]]))
        for a, b in zip(suffix_array, suffix_array[1:])
    ]
    assert build_lcp_array(text, suffix_array).tolist() == [0, *expected_lcp]


def test_byte_slices_handles_overlapping_spans_of_every_size():
    data = bytes(range(200, 230))
    spans = [
        (start, size)
        for start in range(len(data))
        for size in range(len(data) - start + 1)
    ]
    column = arrays.byte_slices(np.frombuffer(data, np.uint8), *np.array(spans).T)
    assert column.to_pylist() == [data[start : start + size] for start, size in spans]


def test_winnow_covers_each_window_exactly_once_with_few_segments():
    data = np.frombuffer(generate_text(1, 30_000).encode(), np.uint8)
    bounds = np.array([0, 50, 50, 150, 70_000, len(data)])
    *_, starts, stops = winnow(data, bounds, 100)
    window_offsets = [
        offset
        for start, stop in zip(starts, stops)
        for offset in range(start, stop - 99)
    ]
    assert window_offsets == [
        offset
        for start, stop in zip(bounds, bounds[1:])
        for offset in range(start, stop - 99)
    ]
    assert len(starts) < len(data) / 30
