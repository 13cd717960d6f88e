"""Encode text as token ids using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from tokenizers import Tokenizer

from stockflow.llm.arrays import offsets, concat_ranges, sums

REMEMBERED_IDS = 5_000_000
_WORDS_PER_CALL = 128
# Control character that delimits words so that many can be encoded in one tokenizer call.
_SEPARATOR = "\x01"

# The concatenated token ids of a batch of texts, and the token count of each text.
EncodedBatch = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition and its end-of-document token id.

    Set ``ignores_spaces`` for a tokenizer that drops whitespace and never merges across it. Each
    distinct word is then encoded once, which produces the same ids several times faster.
    """

    definition: str
    end_id: int
    ignores_spaces: bool = False

    @classmethod
    def from_file(
        cls,
        filename: str,
        end_id: int,
        ignores_spaces: bool = False,
        folder: str | None = None,
    ) -> Vocabulary:
        """Load a tokenizer file from ``folder`` (default: ``$TOKENIZER_DIR``).

        The file only needs to exist on the driver.
        """
        path = Path(folder or os.environ["TOKENIZER_DIR"], filename)
        return cls(path.read_text(encoding="utf-8"), end_id, ignores_spaces)


class Encoder:
    """Encodes batches of texts, reusing a bounded word cache across batches."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._divider = self._ids(_SEPARATOR)
        self._memory = _WordCache()

    def encode(self, texts: pa.Array) -> EncodedBatch:
        """Encode each text in full and append the end-of-document id. Nulls are treated as empty."""
        texts = texts.fill_null("").cast(pa.string())
        if self._vocabulary.ignores_spaces:
            ids, token_counts = self._encode_by_word(texts)
        else:
            ids, token_counts = self._encode_each(texts.to_pylist())
        return (
            np.insert(ids, np.cumsum(token_counts), self._vocabulary.end_id),
            token_counts + 1,
        )

    def _encode_by_word(self, texts: pa.Array) -> EncodedBatch:
        word_lists = pc.ascii_split_whitespace(texts)
        dict_array = word_lists.flatten().dictionary_encode()
        cache_indices = self._memory.places_of(
            dict_array.dictionary, self._encode_together
        )
        ids, token_counts = self._memory.ids_at(
            cache_indices, dict_array.indices.to_numpy().astype(np.intp)
        )
        return ids, sums(token_counts, offsets(word_lists.value_lengths().to_numpy()))

    def _encode_together(self, words: Sequence[str]) -> EncodedBatch:
        if len(self._divider) == 1:
            ids = np.array(self._ids(f" {_SEPARATOR} ".join([*words, ""])), np.uint32)
            separator_indices = np.flatnonzero(ids == self._divider[0])
            # More separators than words means that a word's own tokens include the separator id.
            if len(separator_indices) == len(words):
                return (
                    np.delete(ids, separator_indices),
                    np.diff(separator_indices, prepend=-1) - 1,
                )
        return self._encode_each(words)

    def _encode_each(self, texts: Sequence[str]) -> EncodedBatch:
        id_lists = [self._ids(text) for text in texts]
        token_counts = np.array([len(ids) for ids in id_lists], np.int64)
        return (
            np.fromiter(chain.from_iterable(id_lists), np.uint32, token_counts.sum()),
            token_counts,
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


class _WordCache:
    """Cache of token ids per word, sorted by 128-bit word digest. Uses about 40 bytes per word."""

    def __init__(self):
        self._ids = np.zeros(0, np.uint32)
        self._highs, self._lows = np.zeros((2, 0), np.uint64)
        self._starts, self._sizes = np.zeros((2, 0), np.int32)

    def places_of(
        self, words: pa.Array, encode: Callable[[Sequence[str]], EncodedBatch]
    ) -> np.ndarray:
        """Return the cache indices of distinct ``words``, encoding and inserting cache misses."""
        self._make_room()
        digests = b"".join(
            map(xxhash.xxh3_128_digest, np.asarray(words.cast(pa.binary())))
        )
        digest_halves = np.frombuffer(digests, np.uint64).reshape(-1, 2)
        order = np.argsort(digest_halves[:, 0])
        highs, lows = digest_halves[order].T
        slots = np.searchsorted(self._highs, highs)
        is_miss = slots == len(self._highs)
        for cached, requested in ((self._highs, highs), (self._lows, lows)):
            is_miss[~is_miss] = cached[slots[~is_miss]] != requested[~is_miss]
        if is_miss.any():
            encoded = map(
                encode, batched(words.take(order[is_miss]).to_pylist(), _WORDS_PER_CALL)
            )
            ids, token_counts = map(np.concatenate, zip(*encoded))
            self._highs = np.insert(self._highs, slots[is_miss], highs[is_miss])
            self._lows = np.insert(self._lows, slots[is_miss], lows[is_miss])
            self._starts = np.insert(
                self._starts,
                slots[is_miss],
                len(self._ids) + offsets(token_counts)[:-1],
            )
            self._sizes = np.insert(self._sizes, slots[is_miss], token_counts)
            self._ids = np.concatenate((self._ids, ids))
        cache_indices = np.empty_like(order)
        cache_indices[order] = slots + offsets(is_miss)[:-1]
        return cache_indices

    def ids_at(
        self, cache_indices: np.ndarray, word_indices: np.ndarray
    ) -> EncodedBatch:
        """Return the token ids and counts of the words at ``cache_indices[word_indices]``."""
        starts, sizes = (
            column[cache_indices].take(word_indices)
            for column in (self._starts, self._sizes)
        )
        return self._ids.take(concat_ranges(starts, sizes)), sizes

    def _make_room(self) -> None:
        """Evict the newest entries when the cache is full, since frequent words are seen early."""
        if len(self._ids) > REMEMBERED_IDS:
            self._ids = self._ids[: REMEMBERED_IDS * 2 // 3]
            keep_mask = self._starts + self._sizes <= len(self._ids)
            self._highs, self._lows = self._highs[keep_mask], self._lows[keep_mask]
            self._starts, self._sizes = self._starts[keep_mask], self._sizes[keep_mask]
