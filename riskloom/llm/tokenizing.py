"""Encode full texts with a ``tokenizers`` file, caching word encodings to avoid repeated work."""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from riskloom.llm.arrays import slice_by_size, numbered, sizes_to_offsets, ranges
from riskloom.llm.text import Texts

# Scanning the word cache has a fixed cost per chunk, so use large chunks to amortize it.
ENCODING_CHUNK_BYTES = 4 << 20

_MAX_CACHED_TOKENS = 4 << 20
_UNCACHED_BYTES_PER_BATCH = 1 << 15

# Synthetic text covering every type of word boundary used for splitting.
_PROBE_TEXT = "It's 3.14, or 1,000.5!\n\n  Añade é. ΟΔΟΣ, x\t(y)...z .a\r\nb  c  \n,d 漢字 e.g. end. "


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return a tokenizer's path, under ``TOKENIZER_DIR`` by default. It must also be accessible to executors."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Tokens:
    """Token ids for a batch of texts, where text i maps to ``ids[offsets[i]:offsets[i + 1]]``.

    ``spans``, if requested, holds each token's start and end character offsets in the concatenated texts.
    """

    ids: np.ndarray
    offsets: np.ndarray
    spans: np.ndarray | None = None

    def ended_by(self, end_id: int) -> Tokens:
        """Return the tokens with ``end_id`` appended to each text."""
        ids = np.insert(self.ids, self.offsets[1:], end_id)
        return Tokens(ids, self.offsets + np.arange(len(self.offsets)))


def serialize_token_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize each list of ids as little-endian unsigned 32-bit integers, readable by ``np.frombuffer``."""
    return Texts(ids.astype("<u4", copy=False).view(np.uint8), 4 * offsets).to_arrow()


@lru_cache(maxsize=2)
def load_encoder(path: str, with_spans: bool = False) -> Encoder:
    """Return the per-process encoder for a tokenizer file. Its word cache is reused across tasks."""
    return Encoder(Tokenizer.from_file(path), with_spans)


class Encoder:
    """Caching encoder whose ids exactly match untruncated ``tokenizer.encode(text, add_special_tokens=False)``.

    Typical tokenizers never merge a word with a following space, period or comma. Texts are split at
    those boundaries, and only uncached words are sent to the tokenizer. Splitting is disabled if it
    changes the encoding of a probe text.
    """

    def __init__(
        self,
        tokenizer: Tokenizer,
        with_spans: bool = False,
        memory: int = _MAX_CACHED_TOKENS,
    ):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.vocabulary_size = tokenizer.get_vocab_size()
        self._tokenizer = tokenizer
        self._with_spans = with_spans
        self._memory = memory
        self._words = pa.array([], pa.binary())
        self._offsets = np.zeros(1, np.int64)
        self._ids = np.zeros(0, np.uint32)
        self._spans = np.zeros((0, 2), np.int32)
        self.cuts_words = True
        self.cuts_words = self._encodes_probe_alike()

    def encode(self, column: pa.Array) -> Tokens:
        """Encode each text, treating nulls as empty and decoding invalid UTF-8 as replacement characters."""
        texts = Texts.of(column)
        is_boundary = (
            _find_word_ends(texts.data)
            if self.cuts_words
            else np.zeros(len(texts.data) + 1, bool)
        )
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        word_idx, unique_words = numbered(Texts(texts.data, boundaries).to_arrow())
        slots = self._slots(unique_words)
        cache_starts = self._offsets[slots]
        sizes = (self._offsets[slots + 1] - cache_starts)[word_idx]
        token_idx = ranges(cache_starts[word_idx], sizes)
        offsets = sizes_to_offsets(sizes)[np.searchsorted(boundaries, texts.offsets)]
        if not self._with_spans:
            return Tokens(self._ids[token_idx], offsets)
        word_starts = sizes_to_offsets(
            pc.utf8_length(unique_words.view(pa.string())).to_numpy()[word_idx]
        )[:-1]
        spans = (
            self._spans.take(token_idx, axis=0) + np.repeat(word_starts, sizes)[:, None]
        )
        return Tokens(self._ids[token_idx], offsets, spans)

    def _slots(self, words: pa.Array) -> np.ndarray:
        """Return the cache slots of the given distinct words, encoding and caching any misses."""
        if len(self._ids) + len(self._words) > self._memory:
            self._forget_later_half()
        match_idx = pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        slots = np.full(len(words), -1)
        slots[match_idx[match_idx >= 0]] = np.flatnonzero(match_idx >= 0)
        misses = np.flatnonzero(slots < 0)
        slots[misses] = len(self._words) + np.arange(len(misses))
        self._learn(words.take(misses))
        return slots

    def _learn(self, words: pa.Array) -> None:
        ids = [self._ids]
        spans = [self._spans]
        sizes = [np.diff(self._offsets)]
        for word_slice in slice_by_size(
            pc.binary_length(words).to_numpy(), _UNCACHED_BYTES_PER_BATCH
        ):
            strings = [
                word.decode(errors="replace") for word in words[word_slice].to_pylist()
            ]
            encoding = self._tokenizer.encode(
                strings, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.uint32))
            sizes.append(
                np.bincount(
                    np.array(encoding.word_ids, np.int64), minlength=len(strings)
                )
            )
            if self._with_spans:
                spans.append(
                    np.fromiter(
                        chain.from_iterable(encoding.offsets), np.int32
                    ).reshape(-1, 2)
                )
        self._words = pa.concat_arrays([self._words, words])
        self._ids, self._spans = np.concatenate(ids), np.concatenate(spans)
        self._offsets = sizes_to_offsets(np.concatenate(sizes))

    def _forget_later_half(self) -> None:
        """Evict at least the newer half of the cache, since frequent words tend to be cached early."""
        n_words = min(
            len(self._words) // 2,
            int(np.searchsorted(self._offsets[1:], self._memory // 2)),
        )
        self._words, self._offsets = self._words[:n_words], self._offsets[: n_words + 1]
        self._ids, self._spans = (
            self._ids[: self._offsets[-1]],
            self._spans[: self._offsets[-1]],
        )

    def _encodes_probe_alike(self) -> bool:
        expected = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False)
        actual = self.encode(pa.array([_PROBE_TEXT]))
        spans_match = not self._with_spans or np.array_equal(
            actual.spans, expected.offsets
        )
        return actual.ids.tolist() == expected.ids and spans_match


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Flag each space or newline after a visible character, and each period or comma after an ASCII letter."""
    padded = np.concatenate([np.zeros(2, np.uint8), data, np.zeros(1, np.uint8)])
    lead_byte = padded[:-2]
    prev_byte = padded[1:-1]
    next_byte = padded[2:]
    # Printable ASCII, or a two-byte character from U+00C0 upward (a range with no whitespace).
    after_visible = ((prev_byte > 0x20) & (prev_byte < 0x7F)) | (
        (lead_byte >= 0xC3) & (lead_byte <= 0xDF)
    )
    after_letter = (prev_byte | 0x20) - np.uint8(ord("a")) < 26
    before_space = (next_byte == ord(" ")) | (next_byte == ord("\n"))
    before_punctuation = (next_byte == ord(".")) | (next_byte == ord(","))
    return (after_visible & before_space) | (after_letter & before_punctuation)
