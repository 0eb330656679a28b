"""Encode texts as token ids using a byte-level BPE file from the ``tokenizers`` library.

Such a tokenizer never merges the end of a word with the whitespace after it. Texts are split at those
boundaries, and each distinct word is encoded once and cached. This produces the same ids as encoding
the whole text, several times faster. Words containing only letters need no pre-tokenization, so they
go straight to the tokenizer's model.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wattledger.llm.arrays import HASH_MULTIPLIER, as_binary, from_binary, chunk_texts
from wattledger.llm.corpus import string_or_empty

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

_CHUNK_BYTES = 2**22
_MAX_CACHED_WORDS = 2**21
_WORDS_PER_STRING = 64
_STRINGS_PER_CALL = 256
_LOW_32_MASK = 2**32 - 1

# Latin, Greek and Cyrillic characters classified as letters in every Unicode version.
_PLAIN_WORD = (
    "^[ \n]?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u017f\u03b1-\u03c9\u0410-\u044f]+$"
)
# Byte-to-character mapping of a byte-level vocabulary. No byte maps to a space.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_ALPHABET = np.array(
    [
        256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte
        for byte in range(256)
    ],
    "<u2",
)


class Vocabulary:
    """A tokenizer file, broadcast to the executors once. ``path`` defaults to a file in ``$TOKENIZER_DIR``."""

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        ).read_text(encoding="utf-8")
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        splits_words = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        if (
            not splits_words
            or pre_tokenizer["add_prefix_space"]
            or config["normalizer"]
        ):
            raise ValueError(
                "The tokenizer must be a byte-level BPE without a normalizer or a prefix space."
            )
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(self, texts: pa.Array | pa.ChunkedArray) -> Iterator[np.ndarray]:
        """Yield the token ids of each text from ``to_valid_utf8``.

        Runs inside a task. The encoder is cached for the lifetime of the worker's broadcast value.
        """
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = WordEncoder(worker_state["definition"])
        for chunk in chunk_texts(texts, _CHUNK_BYTES):
            yield from worker_state["encoder"].encode(chunk)
            # Arrow's pool retains freed memory, and workers are reused across tasks.
            pa.default_memory_pool().release_unused()

    def count(self, column: str = "text") -> Column:
        """Return the token count of each text, or 0 for null."""

        @F.arrow_udf("long")
        def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                yield pa.array([len(ids) for ids in self.encode(texts)], pa.int64())

        return count_tokens(to_valid_utf8(column))


def to_valid_utf8(column: str = "text") -> Column:
    """Convert a text column to valid UTF-8 bytes, treating null as empty."""
    return F.make_valid_utf8(string_or_empty(column)).cast("binary")


class WordEncoder:
    """Encodes texts word by word, with a bounded cache of token ids per word."""

    def __init__(self, definition: str, capacity: int = _MAX_CACHED_WORDS) -> None:
        # Disable tokenizer parallelism by default, since each Spark task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        token_lengths = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        token_lengths |= {
            token_id: len(token.content.encode())
            for token_id, token in self._tokenizer.get_added_tokens_decoder().items()
        }
        self._token_bytes = np.array(
            [
                token_lengths.get(token_id, 0)
                for token_id in range(max(token_lengths) + 1)
            ]
        )
        self._id_type = np.min_scalar_type(max(token_lengths))
        self._separator = max(token_lengths) + 1
        self._model = _build_merges_only_tokenizer(
            json.loads(definition), self._separator
        )
        self._capacity = capacity
        # The empty word is always cached. Keys stay sorted and pack a word's hash (high bits) and cache index (low bits).
        self._words = self._ids = pa.array([b""])
        self._keys = np.zeros(1, np.int64)

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        joined = b"".join(texts)
        text_ends = np.cumsum([len(text) for text in texts])
        is_boundary = _find_safe_boundaries(
            joined, before_marks=self._model is not None
        )
        is_boundary[text_ends] = True
        boundaries = np.flatnonzero(is_boundary)
        dict_encoded = as_binary(
            np.frombuffer(joined, np.uint8), boundaries
        ).dictionary_encode()
        ids, token_offsets = from_binary(
            self._look_up(dict_encoded.dictionary).take(dict_encoded.indices),
            self._id_type,
        )
        return [
            ids[start:end]
            for start, end in pairwise(
                [0, *token_offsets[np.searchsorted(boundaries, text_ends)].tolist()]
            )
        ]

    def _look_up(self, words: pa.Array) -> pa.Array:
        if len(self._words) > self._capacity:
            # Evict the newest entries, since frequent words tend to be seen first.
            num_retained = self._capacity // 2 + 1
            self._words, self._ids = (
                self._words[:num_retained],
                self._ids[:num_retained],
            )
            self._keys = self._keys[self._keys & _LOW_32_MASK < num_retained]
        hashes = _hash_words(words)
        cache_indices = np.empty(len(words), np.int64)
        lookup_keys = np.sort(hashes | np.arange(len(words)))
        candidate_keys = self._keys.take(
            np.searchsorted(self._keys, lookup_keys & ~_LOW_32_MASK), mode="clip"
        )
        cache_indices[lookup_keys & _LOW_32_MASK] = candidate_keys & _LOW_32_MASK
        # The hash lookup only finds a candidate entry, so compare the bytes to confirm a cache hit.
        if len(
            misses := np.flatnonzero(
                pc.not_equal(self._words.take(cache_indices), words)
            )
        ):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            new_words = words.take(misses)
            new_keys = np.sort(hashes[misses] | cache_indices[misses])
            self._ids = pa.concat_arrays([self._ids, self._tokenize(new_words)])
            self._words = pa.concat_arrays([self._words, new_words])
            self._keys = np.insert(
                self._keys, np.searchsorted(self._keys, new_keys), new_keys
            )
        return self._ids.take(cache_indices)

    def _tokenize(self, words: pa.Array) -> pa.Array:
        if self._model is None:
            return self._split_and_merge(words)
        is_plain = np.asarray(
            pc.match_substring_regex(words.view(pa.string()), _PLAIN_WORD)
        )
        plain_indices = np.flatnonzero(is_plain)
        other_indices = np.flatnonzero(~is_plain)
        ids = pa.concat_arrays(
            [
                self._merge(words.take(plain_indices)),
                self._split_and_merge(words.take(other_indices)),
            ]
        )
        return ids.take(
            np.argsort(np.append(plain_indices, other_indices), kind="stable")
        )

    def _merge(self, words: pa.Array) -> pa.Array:
        """Encode plain words with the BPE model alone, batching many words per string.

        A space is inserted as a separator before each word and after each newline.
        """
        data, word_offsets = from_binary(words, np.uint8)
        separator_offsets = np.append(
            word_offsets[:-1], np.flatnonzero(data == ord("\n")) + 1
        )
        byte_level_text = (
            np.insert(_ALPHABET.take(data), separator_offsets, ord(" "))
            .tobytes()
            .decode("utf-16-le")
        )
        batch_offsets = np.append(word_offsets[:-1:_WORDS_PER_STRING], len(data))
        batch_offsets += np.searchsorted(np.sort(separator_offsets), batch_offsets)
        ids = _encode_strings(
            self._model,
            (
                byte_level_text[start:end]
                for start, end in pairwise(batch_offsets.tolist())
            ),
        )
        return self._by_word(ids[ids != self._separator], word_offsets)

    def _split_and_merge(self, words: pa.Array) -> pa.Array:
        """Encode arbitrary words with the full tokenizer, batching many words per string where safe."""
        data, word_offsets = from_binary(words, np.uint8)
        joined = data.tobytes()
        is_batch_boundary = ~_find_safe_boundaries(joined)[word_offsets]
        is_batch_boundary[::_WORDS_PER_STRING] = is_batch_boundary[-1] = True
        strings = (
            joined[start:end].decode()
            for start, end in pairwise(word_offsets[is_batch_boundary].tolist())
        )
        return self._by_word(_encode_strings(self._tokenizer, strings), word_offsets)

    def _by_word(self, ids: np.ndarray, word_offsets: np.ndarray) -> pa.Array:
        """Group token ids by word, using token byte lengths to recover the word boundaries."""
        token_offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), word_offsets, side="right"
        )
        return as_binary(ids.astype(self._id_type), token_offsets)


def _build_merges_only_tokenizer(config: dict, separator_id: int) -> Tokenizer | None:
    """Build a tokenizer that only applies the BPE merges, with a space as a separator token that no merge crosses.

    Return None if the model has word-level options, or if an added token might be part of a plain word or
    contain a period or comma.
    """
    model = config["model"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    added_tokens_are_safe = all(
        re.fullmatch(r"[<\[][^.,]*", token["content"])
        for token in config.get("added_tokens", [])
    )
    if (
        model.get("type") != "BPE"
        or any(map(model.get, unsupported_options))
        or " " in model["vocab"]
        or not added_tokens_are_safe
    ):
        return None
    return Tokenizer.from_str(
        json.dumps({"model": model | {"vocab": model["vocab"] | {" ": separator_id}}})
    )


def _encode_strings(tokenizer: Tokenizer, strings: Iterable[str]) -> np.ndarray:
    encodings = chain.from_iterable(
        tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        for batch in batched(strings, _STRINGS_PER_CALL)
    )
    return np.fromiter(
        chain.from_iterable(encoding.ids for encoding in encodings), np.int32
    )


def _hash_words(words: pa.Array) -> np.ndarray:
    """Hash each word's length and its first and last eight bytes into the high 32 bits of an int64."""
    data, word_offsets = from_binary(words, np.uint8)
    eight_bytes_at = np.ndarray(
        len(data) + 1, "<u8", data.tobytes() + bytes(8), strides=1
    )
    lengths = np.diff(word_offsets).astype(np.uint64)
    excess_bits = 64 - 8 * np.minimum(lengths, 8)
    hashes = eight_bytes_at[word_offsets[:-1]] << excess_bits
    hashes = (hashes ^ hashes >> 32) * HASH_MULTIPLIER + lengths
    hashes += (
        eight_bytes_at[np.maximum(word_offsets[:-1], word_offsets[1:] - 8)]
        << excess_bits
    )
    return ((hashes ^ hashes >> 32) * HASH_MULTIPLIER).view(np.int64) & ~_LOW_32_MASK


def _find_safe_boundaries(text: bytes, before_marks: bool = False) -> np.ndarray:
    """Return a mask of safe split offsets: both ends of the text, and spaces or newlines that follow non-whitespace.

    ``before_marks`` also splits before a period or comma that follows a-z, reducing the number of distinct words.
    """
    data = np.frombuffer(text, np.uint8)
    is_space = (data == ord(" ")) | (data == ord("\n"))
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & (data[:-1] > ord(" "))
    # Non-ASCII whitespace is encoded as two bytes starting with C2, or three starting with E1 to E3.
    is_boundary[2:-1] &= data[:-2] != 0xC2
    is_boundary[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    if before_marks:
        is_boundary[1:-1] |= ((data[1:] == ord(".")) | (data[1:] == ord(","))) & (
            data[:-1] - ord("a") < 26
        )
    return is_boundary
