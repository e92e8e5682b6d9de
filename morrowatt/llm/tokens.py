"""Encode text as token ids using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import json
import os
import re
from functools import reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from morrowatt.llm import arrays
from morrowatt.llm.corpus import MEGABYTE, broadcast_model

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
MAX_CACHE_BYTES = 32 * MEGABYTE
SLOT_BITS = 22
SENTENCE_PUNCTUATION = ".,;:!?"
# Latin-1 letters with an optional leading space. The pre-tokenizer would not split these, so they can bypass it.
UNSPLIT_WORD_PATTERN = re.compile(
    rb" ?(?:[A-Za-z]++|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])++"
)
# Byte-level models map printable bytes to their Latin-1 characters and the rest to code points starting at 256.
NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
BYTE_SYMBOLS = [
    256 + NON_PRINTABLE_BYTES.index(byte) if byte in NON_PRINTABLE_BYTES else byte
    for byte in range(256)
]


def broadcast_encoder(
    spark: SparkSession, path: str | None = None
) -> Broadcast[Encoder]:
    """Broadcast an encoder for the vocabulary file at ``path``, or for the default vocabulary in ``TOKENIZER_DIR``."""
    vocab_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    return broadcast_model(spark, Encoder(vocab_path.read_text(encoding="utf-8")))


class Encoder:
    """Caching encoder that produces the same ids as tokenizing each full text without special tokens.

    Byte-level tokenizers never merge across word boundaries, so each distinct word is tokenized once, and the first
    ``remembered_bytes`` of words and ids are cached for later batches. Other tokenizers receive the full texts.
    """

    def __init__(self, tokenizer_json: str, remembered_bytes: int = MAX_CACHE_BYTES):
        self._definition = tokenizer_json
        self._by_word = _splits_before_words(json.loads(tokenizer_json))
        self._remembered = remembered_bytes if self._by_word else 0
        self._tokenizer = self._slots = None
        self._words = pa.array([b""], pa.large_binary())
        self._ids = pa.array([[]], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. ``texts`` must not contain nulls."""
        if self._tokenizer is None:
            self._tokenizer, self._slots = Tokenizer.from_str(
                self._definition
            ), np.zeros(1 << SLOT_BITS, np.int32)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        data, text_bounds = arrays.flatten_bytes(texts)
        is_boundary = (
            _find_word_boundaries(data)
            if self._by_word
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        ids = self._look_up(data, word_bounds)
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[
            np.searchsorted(word_bounds, text_bounds)
        ].astype(np.int64)

    def _look_up(self, data: np.ndarray, word_bounds: np.ndarray) -> pa.ListArray:
        """Return each word's token ids. A hash slot holds one cached word, and a hit requires an exact byte match."""
        words = arrays.to_binary_array(data, word_bounds)
        slots = (
            arrays.hash_slices(data, word_bounds[:-1], word_bounds[1:])
            >> np.uint64(64 - SLOT_BITS)
        ).view(np.int64)
        cache_indices = self._slots[slots]
        misses = pc.indices_nonzero(
            pc.not_equal(self._words.take(cache_indices), words)
        ).to_numpy()
        new_words = words.take(misses).dictionary_encode()
        empty_slot_misses = misses[cache_indices[misses] == 0]
        cache_indices[misses] = len(self._words) + new_words.indices.to_numpy()
        ids = pa.concat_arrays([self._ids, self._tokenize(new_words.dictionary)])
        if self._words.nbytes + self._ids.nbytes < self._remembered:
            self._words, self._ids = (
                pa.concat_arrays([self._words, new_words.dictionary]),
                ids,
            )
            self._slots[slots[empty_slot_misses]] = cache_indices[empty_slot_misses]
        return ids.take(cache_indices)

    def _tokenize(self, words: pa.Array) -> pa.ListArray:
        tokenize_word = self._tokenizer.model.tokenize
        ids = []
        bounds = [0]
        for word in words.to_numpy(zero_copy_only=False):
            if self._by_word and UNSPLIT_WORD_PATTERN.fullmatch(word):
                ids += [
                    token.id
                    for token in tokenize_word(
                        word.decode("latin-1").translate(BYTE_SYMBOLS)
                    )
                ]
            else:
                ids += self._tokenizer.encode(
                    word.decode(errors="replace"), add_special_tokens=False
                ).ids
            bounds.append(len(ids))
        return arrays.to_list_array(np.array(ids, np.int32), np.array(bounds))


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of offsets where adjacent Latin-1 characters guarantee that a byte-level tokenizer splits.

    Boundaries fall before a space that is not inside a whitespace run, before sentence punctuation that follows a
    letter, and after a single newline.
    """
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_accented = (
        (data[:-1] == 0xC3)
        & (data[1:] & 0xC0 == 0x80)
        & (data[1:] != 0x97)
        & (data[1:] != 0xB7)
    )
    is_letter[:-1] |= is_accented
    is_letter[1:] |= is_accented
    is_visible = is_letter | (data > 0x20) & (data < 0x7F)
    is_punctuation = reduce(
        np.logical_or, (data == byte for byte in SENTENCE_PUNCTUATION.encode())
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-2] = (data[1:-1] == ord(" ")) & (
        is_visible[:-2] | is_letter[2:]
    ) | is_punctuation[1:-1] & is_letter[:-2]
    is_boundary[2:-1] |= (data[1:-1] == ord("\n")) & is_visible[:-2] & is_visible[2:]
    return is_boundary


def _splits_before_words(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens", [])
    separators = {*SENTENCE_PUNCTUATION, " ", "\n"}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not any(
            token["lstrip"] or token["rstrip"] or separators & set(token["content"])
            for token in added_tokens
        )
    )
