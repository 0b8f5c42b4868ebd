"""Test Huffman codes against brute-force search and token files against the reference tokenizer."""

import os
import zlib
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallymill.llm import huffman
from tallymill.llm.queries import stored_token_ids
from tallymill.llm.support.ragged import Ragged
from tallymill.llm.tables import load_bpe_encoder
from tallymill.llm.token_files import read_token_files, write_token_files
from tallymill.llm.tokenizing import TextEncoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.tables import read_rows


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def encoder():
    return load_bpe_encoder()


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None)
@given(st.lists(st.integers(1, 1000), min_size=2, max_size=6), st.integers(3, 4))
def test_code_lengths_are_optimal_within_max_bits(counts, max_bits):
    candidates = np.array(list(product(range(1, max_bits + 1), repeat=len(counts))))
    decodable = candidates[(0.5**candidates).sum(axis=1) <= 1]
    lengths = huffman.compute_code_lengths(np.array([0, *counts]), max_bits)
    assert (
        lengths[0] == 0
        and lengths.max() <= max_bits
        and (0.5 ** lengths[1:]).sum() == 1
    )
    assert lengths[1:] @ counts == (decodable @ counts).min()


def test_rejects_too_many_ids_for_max_bits():
    with pytest.raises(ValueError, match="9 ids"):
        huffman.compute_code_lengths(np.ones(9, int), 3)


def test_codes_are_canonical():
    # Expected codewords by token ID: 1 -> 0, 0 -> 10, 2 -> 110, 3 -> 111.
    code = huffman.HuffmanCode(np.array([2, 1, 3, 3]))
    encoded, _ = code.encode(Ragged.from_rows([np.array([0, 1, 2, 3]), np.array([3])]))
    assert [row.tolist() for row in encoded] == [[0b10011011, 0b10000000], [0b11100000]]


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 400), min_size=1, max_size=5),
    st.integers(1, 40),
    st.randoms(),
)
def test_decodes_documents_and_single_blocks(sizes, num_symbols, rng):
    code = huffman.HuffmanCode(
        huffman.compute_code_lengths(2 ** np.arange(num_symbols), 17)
    )
    rows = [rng.choices(range(num_symbols), k=size) for size in sizes]
    encoded, checkpoints = code.encode(Ragged.from_rows(list(map(np.array, rows))))
    table = code.decoding_table()
    decoded = huffman.decode(table, encoded, checkpoints, np.array(sizes))
    assert [row.tolist() for row in decoded] == rows

    content = next(iter(encoded))
    block_offsets = next(iter(checkpoints))
    last_block = rows[0][(len(block_offsets) - 1) * huffman.BLOCK_IDS :]
    decoded_block = huffman.decode_blocks(
        table, content, block_offsets[-1:], np.array([len(last_block)])
    )
    assert decoded_block.tolist() == last_block


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text(" \n aAsSÉİΣßé̇.,!'1<|>漢") | st.text(), max_size=4))
def test_encoding_by_word_equals_encoding_whole_texts(encoder, ids_of, texts):
    actual = encoder.encode(pa.array(texts, pa.string()))
    assert [row.tolist() for row in actual] == list(map(ids_of, texts))


def test_encoding_by_word_is_exact_for_every_letter_before_punctuation(encoder, ids_of):
    text = " ".join(
        f"A{letter}!," for letter in map(chr, range(0x3000)) if letter.isalpha()
    )
    assert encoder.encode(pa.array([text])).values.tolist() == ids_of(text)


def test_whitespace_sensitive_tokenizer_requires_whole_text_encoding():
    path = get_tokenizer_path("byte_bpe_50k.json")
    text = "Two  spaces\n"
    with pytest.raises(ValueError, match="word by word"):
        TextEncoder(path, by_word=True)
    actual = TextEncoder(path).encode(pa.array([text]))
    assert actual.values.tolist() == Tokenizer.from_file(path).encode(text).ids


def test_token_files_round_trip_preserves_ids_and_order(
    spark, encoder, ids_of, tmp_path
):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(seed, 20 * seed) for seed in range(20))]
    rows = [
        (None, "no id"),
        (-(2**62), "twice"),
        (-(2**62), "twice"),
        *enumerate(texts),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows[::-1]))
    write_token_files(docs_df, str(tmp_path), encoder, end_id=1, shards=4)

    expected = [[*ids_of(text), 1] for _, text in rows]
    offsets = accumulate(map(len, expected), initial=0)
    actual = sorted(
        collect_tuples(read_token_files(spark, str(tmp_path))), key=lambda row: row[1]
    )
    assert actual == [
        (row[0], offset, len(ids), ids)
        for row, offset, ids in zip(rows, offsets, expected)
    ]

    shards = [
        pq.read_table(path)
        for path in sorted((tmp_path / "documents").glob("*.parquet"))
    ]
    combined = pa.concat_tables(shards)
    assert len(shards) == 4 and combined["doc_id"].to_pylist() == [
        doc_id for doc_id, _ in rows
    ]
    assert sum(map(len, combined["content"].to_pylist())) < sum(map(len, expected))


@pytest.mark.parametrize("hot_id", [None, 300])
def test_shard_size_is_bounded_with_skewed_duplicate_rows(
    spark, encoder, ids_of, tmp_path, low_limits, hot_id
):
    rows = [(hot_id, "again")] * 300 + [
        (i, f"text {i}") for i in range(601) if i != 300
    ]
    write_token_files(
        documents(spark, rows), str(tmp_path), encoder, end_id=1, shard_bytes=80
    )

    rows.sort(key=lambda row: -1 if row[0] is None else row[0])
    expected = [[*ids_of(text), 1] for _, text in rows]
    offsets = accumulate(map(len, expected), initial=0)
    actual = sorted(
        collect_tuples(read_token_files(spark, str(tmp_path))), key=lambda row: row[1]
    )
    assert actual == [
        (row[0], offset, len(ids), ids)
        for row, offset, ids in zip(rows, offsets, expected)
    ]
    sizes = [
        pq.read_metadata(path).num_rows
        for path in (tmp_path / "documents").glob("*.parquet")
    ]
    assert len(sizes) > 16 and max(sizes) < 100


def test_empty_table_round_trips(spark, encoder, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), encoder, end_id=1)
    assert read_token_files(spark, str(tmp_path)).count() == 0


def test_sample_corpus_checksums_match_reference(spark, sample_folder, ids_of):
    expected, offset = [], 0
    for row in sorted(
        read_rows(sample_folder, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = np.array([*ids_of(row["text"]), 1], "<u4")
        expected.append((row["doc_id"], offset, len(ids), zlib.crc32(ids.tobytes())))
        offset += len(ids)
    assert_same_rows(stored_token_ids(spark, sample_folder), expected)
