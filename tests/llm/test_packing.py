"""Tests for tokenization, chunking and sequence packing."""

import os
import random
import zlib
from itertools import chain, combinations, groupby, permutations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from morrowatt.llm.packing import (
    SwapSearch,
    best_fit_decreasing,
    chunk_documents,
    pack_documents,
    assign_pieces_to_sequences,
)
from morrowatt.llm.tokens import DEFAULT_VOCABULARY, Encoder
from tests.builders import rows
from tests.llm.samples import EDGE_CASE_TEXTS, corpus, generate_text

FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\u2003",
    "\x1c",
    "a",
    "Zoo",
    "é",
    "'s",
    "'",
    "12",
    "!?",
    "語",
    "😀",
]
ENDINGS = [".", ",", "\n", "\r\n", "<|endoftext|>"]


def read_tokenizer_file(name=DEFAULT_VOCABULARY):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def reference_token_chunks(records, capacity):
    tokenizer = Tokenizer.from_str(read_tokenizer_file())
    for doc_id, text in records:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        stops = range(len(token_ids), 0, -capacity)[::-1]
        for chunk_index, (start, stop) in enumerate(zip([0, *stops], stops)):
            yield doc_id, chunk_index, start, stop - start, np.array(
                token_ids[start:stop], "<u4"
            ).tobytes()


@pytest.mark.parametrize("name", [DEFAULT_VOCABULARY, "word_bpe_49k.json"])
def test_encoder_matches_full_text_tokenization(name):
    rng = random.Random(0)
    tokenizer = Tokenizer.from_str(read_tokenizer_file(name))
    encoder = Encoder(read_tokenizer_file(name), remembered_bytes=10_000)
    for size in (0, 1, 1, 1, 5000, 5000):
        texts = [
            "".join(rng.choices(FRAGMENTS + ENDINGS, k=rng.randrange(25)))
            for _ in range(size)
        ]
        texts += [
            f"a{chr(code)}b {chr(code)}.\n{chr(code)}  {chr(code)}"
            for code in range(size // 10)
        ]
        token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
        ] == expected


@pytest.mark.parametrize("group_size", [40_000, 300])
def test_assigns_each_chunk_once_without_gaps(spark, group_size):
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 1023,
        " a" * 1024,
        " a" * 2047,
        generate_text(0, 30_000),
        *(generate_text(n, n) for n in range(500)),
    ]
    records = [*enumerate(texts), (20, texts[20])]
    assignments = rows(
        assign_pieces_to_sequences(
            chunk_documents(corpus(spark, [*records, (None, "no id")])),
            group_size=group_size,
        )
    )
    expected = sorted(
        (*metadata, zlib.crc32(token_ids))
        for *metadata, token_ids in reference_token_chunks(records, 1024)
    )
    assert [row[:5] for row in assignments] == expected
    sequence_lengths = []
    for _, chunks in groupby(
        sorted(assignments, key=lambda row: row[5:]), lambda row: row[5]
    ):
        sequence_lengths.append(0)
        for _, _, _, length, _, _, offset in chunks:
            assert offset == sequence_lengths[-1]
            sequence_lengths[-1] += length
    assert (
        max(sequence_lengths) <= 1024
        and len(sequence_lengths) <= 1.02 * sum(sequence_lengths) / 1024
    )


def test_packed_sequences_contain_exactly_the_document_tokens(spark):
    records = [
        *enumerate([*EDGE_CASE_TEXTS, *(generate_text(n, n) for n in range(40))]),
        (3, "one"),
    ]
    actual = []
    for _, token_ids, doc_ids, lengths in rows(
        pack_documents(corpus(spark, records), capacity=64)
    ):
        assert len(token_ids) == 4 * sum(lengths) <= 4 * 64
        chunks = np.split(np.frombuffer(token_ids, "<u4"), np.cumsum(lengths)[:-1])
        actual += [(doc_id, chunk.tobytes()) for doc_id, chunk in zip(doc_ids, chunks)]
    assert sorted(actual) == sorted(
        (doc_id, token_ids)
        for doc_id, *_, token_ids in reference_token_chunks(records, 64)
    )


def test_empty_table_produces_no_sequences(spark):
    assert rows(assign_pieces_to_sequences(chunk_documents(corpus(spark, [])))) == []


def test_swap_search_uses_fewer_bins_than_best_fit():
    initial_bins = best_fit_decreasing([5, 4, 3, 3, 3, 2], 10)
    assert initial_bins == [[5, 4], [3, 3, 3], [2]]
    assert sorted(map(sorted, SwapSearch(initial_bins, 10).run())) == [
        [2, 3, 5],
        [3, 3, 4],
    ]


def test_swap_search_swaps_two_chunks_for_one():
    assert sorted(map(sum, SwapSearch([[60, 35], [20, 20, 55]], 100).run())) == [
        90,
        100,
    ]


def test_swap_search_converges_to_local_optimum():
    rng = random.Random(0)
    lengths = [rng.randint(15, 60) for _ in range(300)]
    bins = SwapSearch(best_fit_decreasing(lengths, 100), 100).run()
    assert sorted(chain(*bins)) == sorted(lengths) and max(map(sum, bins)) <= 100
    assert len(bins) < len(best_fit_decreasing(lengths, 100))
    for target_bin, source_bin in permutations(
        [lengths for lengths in bins if sum(lengths) < 100], 2
    ):
        source_sums, target_sums = (
            {sum(subset) for n in range(3) for subset in combinations(items, n)}
            for items in (source_bin, target_bin)
        )
        assert not any(
            max(sum(source_bin), sum(target_bin)) < sum(target_bin) + a - b <= 100
            for a in source_sums
            for b in target_sums
        )


def test_rejects_chunk_larger_than_capacity():
    with pytest.raises(ValueError, match="capacity"):
        best_fit_decreasing([11], 10)
