"""Wrappers for public tokenizers. Tokenizer files are read on the driver and shipped to the executors with the job."""

from __future__ import annotations

import base64
import codecs
import os
import re
import string
from array import array
from collections.abc import Iterator
from itertools import chain
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers

from footfall.llm.arrays import RaggedArray, split_by_size

TOKENIZER_DIR_VARIABLE = "TOKENIZER_DIR"

# ``CachingWordEncoder`` scans its entire cache on every call, so pass it about this many bytes at a time.
ENCODE_BATCH_BYTES = 2**23
_WORDS_PER_BATCH = 2**15
_MAX_CACHED_BATCHES = 256

# Tokenizers return one Python list per word. Small batches let these be freed before the garbage collector scans them.
_TOKENIZER_BATCH_SIZE = 512

# Pre-tokenization pattern that byte-level BPE applies before merging bytes.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The regex engine that runs ``_SPLIT_PATTERN`` fails on whitespace runs ten times this long.
_MAX_WHITESPACE_RUN = 100_000

_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PUNCTUATION = string.punctuation.replace("'", "")

# Byte-level models map each byte to its Latin-1 character, and non-printable bytes to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = (
    bytes(range(256))
    .decode("latin-1")
    .translate(dict(zip(_NON_PRINTABLE_BYTES, range(256, 512))))
)


class Vocabulary:
    """Base class for tokenizers that are built lazily from their file's contents, once per process.

    ``name`` is an absolute path, or a path relative to the ``TOKENIZER_DIR`` directory.
    """

    def __init__(self, name: str) -> None:
        path = (
            Path(name)
            if Path(name).is_absolute()
            else Path(os.environ[TOKENIZER_DIR_VARIABLE], name)
        )
        self._definition = path.read_bytes()
        self._tokenizer = None

    def __getstate__(self) -> dict[str, Any]:
        return {**self.__dict__, "_tokenizer": None}

    @property
    def tokenizer(self) -> Any:
        if self._tokenizer is None:
            self._tokenizer = self._build()
        return self._tokenizer

    def encode_words(self, words: pa.Array) -> RaggedArray:
        """Return the token ids of each word, encoded as if preceded by a space."""
        ids, sizes = array("I"), []
        for encoded in map(self._encode_each, _batch_words(words)):
            ids.extend(chain.from_iterable(encoded))
            sizes += map(len, encoded)
        return RaggedArray.with_sizes(np.asarray(ids), sizes)

    def _encode_each(self, words: list[str]) -> list[list[int]]:
        raise NotImplementedError

    def _build(self) -> Any:
        raise NotImplementedError


class SentencePieceVocabulary(Vocabulary):
    """A SentencePiece model with byte fallback for out-of-vocabulary characters."""

    def fallbacks(self) -> np.ndarray:
        """Return a mask of byte-fallback and unknown tokens, indexed by token id."""
        model = self.tokenizer
        return np.array(
            [
                model.is_byte(token) or model.is_unknown(token)
                for token in range(model.vocab_size())
            ]
        )

    def _encode_each(self, words: list[str]) -> list[list[int]]:
        return self.tokenizer.encode(words, num_threads=1)

    def _build(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._definition)


class ByteBpeVocabulary(Vocabulary):
    """A byte-level BPE vocabulary defined by merge ranks. Concatenating the token bytes reproduces the text."""

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each full text. Special token strings are encoded as ordinary text."""
        return RaggedArray.from_rows(
            [self._encode_one(text) for text in texts.to_pylist()]
        )

    def fallbacks(self) -> np.ndarray:
        """Return a mask of tokens that contain a partial UTF-8 character, indexed by token id."""
        return np.array(
            [
                content.decode(errors="ignore").encode() != content
                for content in self._contents()
            ]
        )

    def token_lengths(self) -> np.ndarray:
        """Return the byte length of each token, indexed by token id."""
        return np.array([len(content) for content in self._contents()])

    def _contents(self) -> list[bytes]:
        return self.tokenizer.decode_tokens_bytes(range(self.tokenizer.n_vocab))

    def _encode_each(self, words: list[str]) -> list[list[int]]:
        encode = self.tokenizer.encode_ordinary
        return [encode(f" {word}") if word else [] for word in words]

    def _encode_one(self, text: str) -> np.ndarray:
        split_points = []
        if len(text) > _MAX_WHITESPACE_RUN:
            whitespace_runs = (match.span() for match in re.finditer(r"\s{64,}", text))
            split_points = [
                pos
                for start, end in whitespace_runs
                for pos in range(
                    start + _MAX_WHITESPACE_RUN, end - 1, _MAX_WHITESPACE_RUN
                )
            ]
        chunks = (
            text[start:end]
            for start, end in zip([0, *split_points], [*split_points, None])
        )
        return np.concatenate(
            [
                self.tokenizer.encode_to_numpy(chunk, disallowed_special=())
                for chunk in chunks
            ]
        )

    def _build(self) -> tiktoken.Encoding:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, self._definition.splitlines())
        }
        return tiktoken.Encoding(
            "ranks", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )


class WordVocabulary(Vocabulary):
    """A ``tokenizers`` vocabulary that drops whitespace, so encoding word by word matches encoding the full text.

    Such tokenizers typically lowercase, split off punctuation and merge UTF-8 bytes. If a probe with every Latin-1
    letter confirms this, plain words take a fast path that calls the model directly and avoids most encoding overhead.
    """

    def __init__(self, name: str) -> None:
        super().__init__(name)
        if self._encode("one two\n\nthree") != list(
            chain(*map(self._encode, ["one", "two", "three"]))
        ):
            raise ValueError(
                f"{name} has tokens for white space, so it cannot encode word by word"
            )
        probes = [
            f"{letter}a{letter}{suffix}"
            for letter in _LETTERS
            for suffix in ("", *_PUNCTUATION, _PUNCTUATION)
        ]
        fast_path_ids, expected_ids = self._encode_directly(
            pa.array(probes)
        ), super().encode_words(pa.array(probes))
        self._has_plain_words = fast_path_ids.to_arrow() == expected_ids.to_arrow()

    @property
    def size(self) -> int:
        return self.tokenizer.get_vocab_size()

    def encode_words(self, words: pa.Array) -> RaggedArray:
        return (
            self._encode_directly(words)
            if self._has_plain_words
            else super().encode_words(words)
        )

    def _encode_each(self, words: list[str]) -> list[list[int]]:
        return list(map(self._encode, words))

    def _encode(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_directly(self, words: pa.Array) -> RaggedArray:
        """Encode words, using the fast path for plain words (a stem of letters and an optional punctuation suffix).

        Each distinct stem and suffix is tokenized once.
        """
        stems = pc.ascii_rtrim(words, _PUNCTUATION)
        suffixes = pc.utf8_ltrim(words, _LETTERS)
        stem_len, suffix_len, word_len = (
            pc.binary_length(part).to_numpy() for part in (stems, suffixes, words)
        )
        is_plain = (stem_len > 0) & (stem_len + suffix_len == word_len)
        plain_parts = [
            pc.if_else(is_plain, part, "") for part in (pc.utf8_lower(stems), suffixes)
        ]
        parts = pa.concat_arrays(plain_parts).dictionary_encode()

        part_ids, slow_path_ids = self._merge_bytes(
            parts.dictionary
        ), super().encode_words(words.filter(~is_plain))
        rows = parts.indices.to_numpy().reshape(2, -1).T.copy()
        rows[~is_plain, 0] = len(part_ids) + np.arange(len(slow_path_ids))
        ids = RaggedArray.stack([part_ids, slow_path_ids]).take(rows.ravel())
        return RaggedArray(ids.values, ids.offsets[::2])

    def _merge_bytes(self, parts: pa.Array) -> RaggedArray:
        tokenize = self.tokenizer.model.tokenize
        ids = array("I")
        sizes = []
        for batch in _batch_words(parts):
            mapped_text, _ = codecs.charmap_decode(
                " ".join(batch).encode(), "strict", _BYTE_TO_UNICODE
            )
            tokenized = list(
                map(tokenize, mapped_text.split(_BYTE_TO_UNICODE[ord(" ")]))
            )
            ids.fromlist([token.id for tokens in tokenized for token in tokens])
            sizes += map(len, tokenized)
        return RaggedArray.with_sizes(np.asarray(ids), sizes)

    def _build(self) -> tokenizers.Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return tokenizers.Tokenizer.from_buffer(self._definition)


class CachingWordEncoder:
    """Encodes texts word by word, calling the vocabulary only on cache misses.

    The new words from each call are cached as one batch. When the cache exceeds ``remembered_words``, the newest half
    of the batches is evicted, since words first seen later tend to be rarer.
    """

    def __init__(
        self, vocabulary: Vocabulary, remembered_words: int = 1_500_000
    ) -> None:
        self._vocabulary = vocabulary
        self._limit = remembered_words
        self._lots: list[tuple[pa.Array, RaggedArray]] = []

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the concatenated token ids of each text's words. Texts must not be null."""
        word_indices, words = _dictionary_encode_words(texts)
        encoded_words, rows = self._recall(words)
        pa.default_memory_pool().release_unused()
        chunks = []
        for start, end in split_by_size(word_indices.sizes, _WORDS_PER_BATCH):
            bounds = word_indices.offsets[start : end + 1]
            ids = encoded_words.take(rows[word_indices.values[bounds[0] : bounds[-1]]])
            chunks.append(RaggedArray(ids.values, ids.offsets[bounds - bounds[0]]))
        return RaggedArray.stack(chunks)

    def _recall(self, words: pa.Array) -> tuple[RaggedArray, np.ndarray]:
        """Return the distinct words' token ids and each word's row index into them, encoding and caching any misses."""
        if (
            sum(len(batch) for batch, _ in self._lots) > self._limit
            or len(self._lots) > _MAX_CACHED_BATCHES
        ):
            del self._lots[len(self._lots) // 2 :]
        matches = pc.index_in(
            pa.chunked_array([batch for batch, _ in self._lots], words.type),
            value_set=words,
        )
        hit_indices = []
        hit_ids = []
        is_miss = np.ones(len(words), bool)
        for batch, ids in self._lots:
            batch_matches = matches[: len(batch)].fill_null(-1).to_numpy()
            matches = matches[len(batch) :]
            hit_indices.append(batch_matches[batch_matches >= 0])
            hit_ids.append(ids.take(np.flatnonzero(batch_matches >= 0)))
            is_miss[hit_indices[-1]] = False

        new_words = words.filter(is_miss)
        new_ids = self._vocabulary.encode_words(new_words)
        self._lots.append((new_words, new_ids))
        rows = np.empty(len(words), np.int64)
        rows[np.concatenate([*hit_indices, np.flatnonzero(is_miss)])] = np.arange(
            len(words)
        )
        return RaggedArray.stack([*hit_ids, new_ids]), rows


def _batch_words(words: pa.Array) -> Iterator[list[str]]:
    for start in range(0, len(words), _TOKENIZER_BATCH_SIZE):
        yield words.slice(start, _TOKENIZER_BATCH_SIZE).to_numpy(
            zero_copy_only=False
        ).tolist()


def _dictionary_encode_words(texts: pa.Array) -> tuple[RaggedArray, pa.Array]:
    """Split texts on whitespace and return each text's word indices and the dictionary of distinct words."""
    word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
    words = word_lists.flatten().dictionary_encode()
    return (
        RaggedArray(
            words.indices.to_numpy(), word_lists.offsets.to_numpy().astype(np.int64)
        ),
        words.dictionary,
    )
