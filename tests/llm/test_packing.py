"""Tests for sequence packing, using the tokenizer's output as the reference."""

import struct
import zlib
from collections import Counter, defaultdict
from itertools import groupby

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import assert_same_rows, assert_same_table, collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, numbered, generate_prose
from voltwarden.llm import queries
from voltwarden.llm.packing import PackingSettings, pack, write_buckets
from voltwarden.llm.tokens import CachingEncoder, read_vocabulary

FRAGMENTS = [
    *"  \n\n\t\r  \x85\x1c.,!?'1é😀漢",
    "a",
    "The",
    "'s",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(read_vocabulary())


@pytest.fixture(scope="module")
def encoder():
    return CachingEncoder(read_vocabulary())


def reference_chunks(tokenizer, rows):
    for doc_id, text, *_ in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        start = 0
        while start < len(token_ids):
            length = min(1024, 2 ** ((len(token_ids) - start).bit_length() - 1))
            chunk_bytes = struct.pack(f"<{length}I", *token_ids[start : start + length])
            yield doc_id, start, length, len(token_ids), chunk_bytes
            start += length


@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1)
)
def test_splitting_at_word_boundaries_preserves_token_ids(tokenizer, encoder, texts):
    token_ids, offsets = encoder.encode(pa.array(texts))
    actual = [
        token_ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
    ]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_packed_sequences_query_assigns_each_chunk_a_unique_sequence_id(
    spark, small_dir, tokenizer
):
    docs = collect_rows(
        spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text")
    )
    expected = [
        (doc_id, start, length, zlib.crc32(chunk_bytes), doc_tokens, 0)
        for doc_id, start, length, doc_tokens, chunk_bytes in reference_chunks(
            tokenizer, docs
        )
    ]
    actual = queries.packed_sequences(spark, small_dir).toArrow()
    assert_same_rows(actual.drop_columns(["sequence_id", "batch_id"]), expected)
    assert sorted(actual["sequence_id"].to_pylist()) == list(range(len(expected)))


def test_batches_have_uniform_sequence_length_regardless_of_partitioning(
    spark, tmp_path
):
    docs = numbered(spark, [generate_prose(n, 10 + 7 * n) for n in range(40)])
    packing_settings = PackingSettings(max_tokens=32, batch_tokens=128)
    packed_df = pack(docs, packing_settings)
    assert_same_table(pack(docs.repartition(7), packing_settings), packed_df)
    batches = defaultdict(list)
    for batch_id, length in collect_rows(packed_df.select("batch_id", "length")):
        batches[batch_id].append(length)
    assert all(
        len(set(lengths)) == 1 and sum(lengths) <= 128 for lengths in batches.values()
    )
    length_counts = Counter(
        length for lengths in batches.values() for length in lengths
    )
    assert sorted(batches) == list(
        range(sum(-(-n * size // 128) for size, n in length_counts.items()))
    )

    write_buckets(packed_df, str(tmp_path / "buckets"))
    assert len(list(tmp_path.glob("buckets/length=*"))) == len(length_counts)
    written_df = spark.read.parquet(str(tmp_path / "buckets")).select(packed_df.columns)
    assert_same_rows(written_df, collect_rows(packed_df))


def test_null_id_rows_are_interleaved_with_other_rows(spark):
    rows = [(n if n % 2 else None, generate_prose(n, 20)) for n in range(200)]
    packed_df = pack(make_documents(spark, rows), PackingSettings(max_tokens=16))
    first_chunks = packed_df.filter("start = 0").orderBy("sequence_id").collect()
    null_id_flags = [row.doc_id is None for row in first_chunks]
    assert (
        len(null_id_flags) == 200
        and max(len(list(run)) for _, run in groupby(null_id_flags)) < 20
    )


def test_max_tokens_must_be_power_of_two():
    with pytest.raises(ValueError):
        PackingSettings(max_tokens=1000)


def test_edge_case_rows(odd_docs, tokenizer):
    actual = pack(odd_docs).toArrow()
    assert_same_rows(
        actual.select(range(5)), reference_chunks(tokenizer, EDGE_CASE_ROWS)
    )
    assert sorted(actual["sequence_id"].to_pylist()) == list(range(len(actual)))


def test_empty_input(no_docs):
    assert pack(no_docs).count() == 0
