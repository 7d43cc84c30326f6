"""Tokenize a batch of texts into words and terms, represented as byte offsets."""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from voltwarden.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    get_bytes_and_offsets,
)

# Fibonacci hashing constant (2^64 divided by the golden ratio): odd, with well-distributed bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_byte_mask(characters: str) -> np.ndarray:
    """Return a boolean lookup table marking the byte values of the given ASCII characters."""
    return np.isin(np.arange(256), list(characters.encode()))


NON_ASCII = np.arange(256) >= 128
WORD_BYTES = ~build_byte_mask(string.whitespace)
TERM_BYTES = build_byte_mask(string.ascii_letters + string.digits) | NON_ASCII


def hash_columns(*columns: np.ndarray) -> np.ndarray:
    """Combine integer columns into one 64-bit hash per row."""
    hashes = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        hashes += column.astype(np.uint64, copy=False)
        hashes *= HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes


@dataclass(frozen=True)
class Words:
    """Word spans (maximal runs of word bytes) in `data`; `counts` is the word count per text."""

    data: np.ndarray
    inside: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: np.ndarray = WORD_BYTES) -> "Words":
        """Tokenize texts, splitting on ASCII whitespace by default."""
        data, offsets = get_bytes_and_offsets(texts)
        is_word_byte = word_bytes.take(data)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return cls(
            data, is_word_byte, starts, ends, np.diff(np.searchsorted(starts, offsets))
        )

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return lengths_to_parent_indices(self.counts)

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning their indices and the vocabulary."""
        tokens = to_binary_array(
            self.data[self.inside], lengths_to_offsets(self.ends - self.starts)
        )
        encoded = pc.dictionary_encode(tokens)
        return encoded.indices.to_numpy(), encoded.dictionary

    def signatures(self) -> np.ndarray:
        """Return a fast feature hash of each word's length and its first and last eight bytes."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        byte_windows = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        excess_bits = (8 * np.maximum(8 - lengths, 0)).astype(np.uint64)
        suffix_starts = np.maximum(self.ends - 8, self.starts)
        return hash_columns(
            lengths,
            byte_windows[self.starts] << excess_bits,
            byte_windows[suffix_starts] << excess_bits,
        )


class TermCounts(NamedTuple):
    """Term frequencies, grouped by text; `sizes` is the number of distinct terms per text."""

    terms: np.ndarray
    counts: np.ndarray
    sizes: np.ndarray


def count_terms(texts: pa.Array, stem_lengths: Sequence[int] = ()) -> TermCounts:
    """Count terms per text: lowercased runs of letters, digits and marks, keyed by a 64-bit hash.

    With `stem_lengths`, term prefixes of those character lengths are counted as additional terms.
    """
    cleaned = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pN\pM]", " "
    )
    words = Words.of(cleaned, TERM_BYTES)
    text_ids, (term_ids, vocabulary) = words.owners(), words.numbered()
    if stem_lengths:
        form_ids, vocabulary = _expand_with_stems(vocabulary, stem_lengths)
        word_indices, form_indices = np.nonzero(form_ids[term_ids] >= 0)
        text_ids = text_ids[word_indices]
        term_ids = form_ids[term_ids[word_indices], form_indices]
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary.to_numpy(False)), np.uint64
    )
    text_term_keys, counts = np.unique(text_ids << 32 | term_ids, return_counts=True)
    return TermCounts(
        hashes.view(np.int64)[text_term_keys & 0xFFFFFFFF],
        counts.astype(np.int32),
        np.bincount(text_term_keys >> 32, minlength=len(texts)),
    )


def _expand_with_stems(
    terms: pa.Array, stem_lengths: Sequence[int]
) -> tuple[np.ndarray, pa.Array]:
    """Return the vocabulary IDs of each term and its stems, and the expanded vocabulary.

    Stems end in a hyphen, which no term contains. The ID is -1 if the term is too short for a stem.
    """
    terms = terms.cast(pa.string())
    forms = [terms]
    term_lengths = pc.utf8_length(terms).to_numpy()
    for length in stem_lengths:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(terms, 0, length), "", "-"
        )
        forms.append(pc.if_else(term_lengths >= length, stems, None))
    encoded = pc.dictionary_encode(pa.concat_arrays(forms))
    form_ids = encoded.indices.fill_null(-1).to_numpy().reshape(len(forms), len(terms))
    return form_ids.T, encoded.dictionary.cast(pa.binary())
