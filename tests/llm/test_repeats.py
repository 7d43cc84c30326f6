"""Test repeated-passage removal against a brute-force sliding-window count."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, numbered, generate_prose
from voltwarden.llm import queries, repeats, suffix_sort
from voltwarden.llm.repeats import (
    RepeatSettings,
    drop_repeated_passages,
    remove_repeats,
)


def reference_remove_repeats(rows, length):
    texts = [(text or "").encode() for _, text, *_ in rows]
    window_counts = Counter(
        text[i : i + length] for text in texts for i in range(len(text) - length + 1)
    )
    for (doc_id, *_), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if window_counts[text[i : i + length]] > 1:
                removal_mask[i : i + length] = b"x" * length
        spans = [
            {"start": run.start(), "stop": run.end()}
            for run in re.finditer(b"x+", removal_mask)
        ]
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


def reference_passage_word_counts(rows, length):
    tokenized_docs = [tuple((text or "").encode().split()) for _, text, *_ in rows]
    window_counts = Counter(
        words[i : i + length]
        for words in tokenized_docs
        for i in range(len(words) - length + 1)
    )
    for words in tokenized_docs:
        starts = (
            i
            for i in range(len(words) - length + 1)
            if window_counts[words[i : i + length]] > 1
        )
        yield len({position for i in starts for position in range(i, i + length)})


def to_symbol_matrix(suffixes):
    width = max(map(len, suffixes)) + 1
    return np.array(
        [[*suffix, *[0] * (width - len(suffix))] for suffix in suffixes], np.uint16
    )


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 2), st.lists(st.integers(1, 2), max_size=9)),
        min_size=1,
    )
)
def test_suffixes_sort_lexicographically_within_buckets(entries):
    entries.sort(key=lambda entry: entry[0])
    buckets, suffixes = zip(*entries)
    result = suffix_sort.sort_suffixes(to_symbol_matrix(suffixes), np.array(buckets))
    assert [entries[i] for i in result.order] == sorted(entries)


def test_sort_retries_after_hash_collision(monkeypatch):
    original_prefix_hashes = suffix_sort._prefix_hashes
    bases = []

    def collide_on_first_call(symbols, base, modulus):
        bases.append(base)
        return original_prefix_hashes(symbols, base, modulus) % (
            3 if len(bases) == 1 else modulus
        )

    monkeypatch.setattr(suffix_sort, "_prefix_hashes", collide_on_first_call)
    suffixes = np.random.default_rng(0).integers(1, 4, (50, 12)).tolist()
    result = suffix_sort.sort_suffixes(to_symbol_matrix(suffixes), np.zeros(50, int))
    assert [suffixes[i] for i in result.order] == sorted(suffixes)
    assert len(set(bases)) == 2


def test_repeated_passages_query_matches_brute_force(spark, small_dir):
    docs = collect_rows(
        spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text")
    )
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
            n_passage_words,
        )
        for (doc_id, size, spans, retained_bytes), n_passage_words in zip(
            reference_remove_repeats(docs, 400), reference_passage_word_counts(docs, 51)
        )
    ]
    assert any(0 < n_removed < size for _, size, n_removed, *_ in expected)
    assert_same_rows(queries.repeated_passages(spark, small_dir), expected)


def test_length_threshold_overlaps_and_document_boundaries(spark):
    shared = generate_prose("shared", 200)
    other = generate_prose("other", 200)
    texts = [
        f"<{shared[:400]}>",
        f"[{shared[:400]}]",
        f"<{other[:399]}>",
        f"[{other[:399]}]",
    ]
    texts += [
        "a" * 400,
        "b" * 401,
        "xy" * 70_000,
        other[400:700],
        other[700:1000],
        other[400:1000],
    ]
    expected = list(reference_remove_repeats(list(enumerate(texts)), 400))
    assert [
        size - len(retained_bytes) for _, size, _, retained_bytes in expected[:6]
    ] == [400, 400, 0, 0, 0, 401]
    assert_same_rows(remove_repeats(numbered(spark, texts)), expected)


@pytest.mark.parametrize("length, bucket", [(1, 4096), (14, 4096), (14, 16), (60, 16)])
def test_finds_all_matches_in_skewed_buckets(spark, length, bucket):
    rng = random.Random(length)

    def generate_noise(size):
        return "".join(rng.choices("ab", k=size))

    passage = generate_noise(length - 1)
    texts = [
        generate_noise(rng.randint(0, 9))
        + passage[rng.randint(0, 4) :]
        + generate_noise(9)
        for _ in range(90)
    ]
    texts += [generate_noise(length + 5)] * 40 + ["z"]
    actual = remove_repeats(numbered(spark, texts), RepeatSettings(length, bucket))
    assert_same_rows(actual, reference_remove_repeats(list(enumerate(texts)), length))


def test_duplicate_rows_are_searched_once_per_task(spark, monkeypatch):
    text = generate_prose("repeated")
    original_search = repeats._search
    range_counts = []
    rows = [(None, text)] * 500 + [(1, f"<{text[:450]}>"), (2, generate_prose("clean"))]

    def search_spy(ranges_df, *args):
        range_counts.append(ranges_df.filter("seed IS NOT NULL").count())
        return original_search(ranges_df, *args)

    monkeypatch.setattr(repeats, "_search", search_spy)
    assert_same_rows(
        remove_repeats(make_documents(spark, rows)), reference_remove_repeats(rows, 400)
    )
    assert 0 < sum(range_counts) < 50


def test_removal_respects_utf8_boundaries_and_drops_emptied_rows(spark):
    shared = generate_prose("shared")
    texts = [f"one ä{shared}é", f"two Ĥ{shared}è", f"{shared}\n", "clean", "", None]
    actual = drop_repeated_passages(numbered(spark, texts)).select("doc_id", "text")
    assert_same_rows(
        actual, [(0, "one "), (1, "two "), (3, "clean"), (4, ""), (5, None)]
    )


def test_edge_case_rows(odd_docs):
    assert_same_rows(
        remove_repeats(odd_docs), reference_remove_repeats(EDGE_CASE_ROWS, 400)
    )


def test_empty_input(no_docs):
    assert remove_repeats(no_docs).count() == 0


def test_passage_of_many_short_words_is_reported_but_not_removed(spark, tmp_path):
    # The passage is synthetic test data.
    passage = " ".join(f"w{n}" for n in range(60))
    docs = numbered(
        spark, [f"one {passage}", f"{passage} two", generate_prose("clean"), None]
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    actual = queries.repeated_passages(spark, str(tmp_path))
    expected = [(0, 0, 60), (1, 0, 60), (2, 0, 0), (3, 0, 0)]
    assert_same_rows(actual.select("doc_id", "n_removed", "n_passage_words"), expected)
