"""Byte-level BPE tokenization with a cache to avoid re-encoding repeated words."""

import json
import os
import string
from collections.abc import Iterable
from itertools import batched, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Encoding, Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from voltwarden.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
)
from voltwarden.llm.words import build_byte_mask

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
MAX_VOCABULARY_BYTES = 64 * 2**20
TOKEN_ID_DTYPE = np.dtype("<u4")
WORD_CACHE_SIZE = 600_000
WORDS_PER_CALL = 64

LETTER_BYTES = build_byte_mask(string.ascii_letters)
VISIBLE_BYTES = build_byte_mask(
    string.ascii_letters + string.digits + string.punctuation
)
PUNCTUATION_BYTES = build_byte_mask(".,;:!?")
# Latin and Cyrillic letters with an optional leading space; the pre-tokenizer never splits these.
PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ]+$"
# This byte never occurs in UTF-8, so no BPE merge can span it.
SEPARATOR_BYTE = 0xFF


def read_vocabulary(path: str | None = None) -> str:
    """Validate a tokenizer file and return its JSON text. Defaults to the file in TOKENIZER_DIR."""
    file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    if file.stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{file} is too large to send to every executor")
    text = file.read_text(encoding="utf-8")
    config = json.loads(text)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    expected = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    is_byte_level = (
        expected.items() <= pre_tokenizer.items()
        and chr(SEPARATOR_BYTE) in model["vocab"]
    )
    if not is_byte_level or config.get("normalizer") or model.get("ignore_merges"):
        raise ValueError(f"{file} is no plain byte-level vocabulary")
    return text


class CachingEncoder:
    """Produces the ids of `Tokenizer.encode(text, add_special_tokens=False)` several times faster.

    Texts are split only where the byte-level pre-tokenizer would split regardless of context. The
    resulting pieces are mostly single words, whose token ids are cached.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._merger = Tokenizer(self._tokenizer.model)
        token_to_id = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(token_to_id.values()) + 1, np.int64)
        self._token_bytes[list(token_to_id.values())] = list(map(len, token_to_id))
        self._barrier_id = token_to_id[chr(SEPARATOR_BYTE)]
        # Printable bytes map to themselves; the rest map to code points starting at 256.
        is_printable = np.isin(np.arange(256), list(map(ord, ByteLevel.alphabet())))
        self._alphabet = np.where(
            is_printable, range(256), 255 + np.cumsum(~is_printable)
        ).astype("<u2")
        self._words = self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        data, offsets = get_bytes_and_offsets(texts)
        split_points = _find_safe_split_points(data, offsets)
        words = pc.dictionary_encode(to_binary_array(data, split_points))
        id_bytes, id_offsets = get_bytes_and_offsets(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return (
            id_bytes.view(TOKEN_ID_DTYPE),
            id_offsets[np.searchsorted(split_points, offsets)]
            // TOKEN_ID_DTYPE.itemsize,
        )

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        """Return each word's token ids as bytes, caching new words until the cache is full."""
        input_indices = (
            pc.index_in(self._words, distinct_words)
            .fill_null(len(distinct_words))
            .to_numpy()
        )
        cache_indices = np.full(len(distinct_words) + 1, -1)
        cache_indices[input_indices] = np.arange(len(input_indices))
        misses = np.flatnonzero(cache_indices[:-1] < 0)
        uncached_strings = distinct_words.take(misses).cast(pa.large_string())
        is_plain = pc.match_substring_regex(
            uncached_strings, PLAIN_WORD_PATTERN
        ).to_numpy(False)
        misses = np.concatenate([misses[is_plain], misses[~is_plain]])
        cache_indices[misses] = len(self._words) + np.arange(len(misses))

        uncached_words = distinct_words.take(misses)
        new_ids = np.append(
            self._merged(uncached_strings.filter(is_plain)),
            self._split(uncached_strings.filter(~is_plain)),
        )
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[new_ids]),
            get_bytes_and_offsets(uncached_words)[1],
        )
        ids = pa.concat_arrays([self._ids, to_binary_array(new_ids, token_offsets)])
        if len(self._words) < WORD_CACHE_SIZE:
            self._words, self._ids = (
                pa.concat_arrays([self._words, uncached_words]),
                ids,
            )
        return ids.take(cache_indices[:-1])

    def _merged(self, words: pa.Array) -> np.ndarray:
        """Encode words that need no pre-tokenization, concatenating many into each BPE call."""
        data, offsets = get_bytes_and_offsets(words)
        text = (
            self._alphabet[np.insert(data, offsets[1:], SEPARATOR_BYTE)]
            .tobytes()
            .decode("utf-16-le")
        )
        starts = (offsets + np.arange(len(offsets)))[:-1:WORDS_PER_CALL].tolist()
        batches = ([text[start:stop]] for start, stop in pairwise([*starts, len(text)]))
        ids = _flatten_token_ids(map(self._merger.encode_batch_fast, batches))
        return ids[ids != self._barrier_id]

    def _split(self, words: pa.Array) -> np.ndarray:
        return _flatten_token_ids(
            self._tokenizer.encode_batch_fast(
                [batch], is_pretokenized=True, add_special_tokens=False
            )
            for batch in batched(words.to_pylist(), WORDS_PER_CALL)
        )


def _flatten_token_ids(batches: Iterable[list[Encoding]]) -> np.ndarray:
    return np.fromiter(
        chain.from_iterable(encoding.ids for (encoding,) in batches), TOKEN_ID_DTYPE
    )


def _find_safe_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    is_letter = LETTER_BYTES.take(data)
    is_visible = VISIBLE_BYTES.take(data)
    is_space = data == ord(" ")
    is_newline = data == ord("\n")
    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[1:-1] = is_visible[:-1] & (is_space | is_newline)[1:] | is_letter[
        :-1
    ] & PUNCTUATION_BYTES.take(data[1:])
    split_mask[:-2] |= is_space[:-1] & is_letter[1:]
    split_mask[2:-1] |= is_visible[:-2] & is_newline[1:-1] & is_letter[2:]
    split_mask[offsets] = True
    return np.flatnonzero(split_mask)
