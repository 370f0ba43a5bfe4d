"""Tests for tokenization, Huffman coding, and token file round trips."""

import heapq
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from quillmeter.llm import tokenizing
from quillmeter.llm.huffman import CanonicalCode, compute_code_lengths
from quillmeter.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from quillmeter.llm.tokenizing import Encoder, resolve_tokenizer_path
from quillmeter.session import tuned
from tests.llm.support import (
    BYTE_BPE,
    WORD_BPE,
    documents,
    reference_token_ids,
    make_edge_case_rows,
    generate_text,
)

hypothesis_settings = settings(deadline=None, database=None, derandomize=True)


@pytest.mark.parametrize(("name", "is_wordwise"), [(WORD_BPE, True), (BYTE_BPE, False)])
@pytest.mark.parametrize("memory", [0, 1 << 20])
def test_token_ids_match_reference_tokenizer(monkeypatch, name, is_wordwise, memory):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_BYTES", memory)
    fragments = [
        *" \n\t\x0b\x1c\x85 ́'sΣİé😀1.,!<|",
        "<|endoftext|>",
        "ll",
        "The",
        "ab",
    ]
    rng = np.random.default_rng(1)
    encoder = Encoder(resolve_tokenizer_path(name), end_id=1)
    assert encoder.is_wordwise == is_wordwise
    for _ in range(3):
        texts = ["".join(rng.choice(fragments, size % 25)) for size in range(1_000)]
        assert encoder.encode(
            pa.array(["cut", *texts])[1:]
        ).to_pylist() == reference_token_ids(name, texts)


@hypothesis_settings
@given(st.lists(st.integers(1, 500), min_size=2, max_size=6), st.integers(3, 4))
def test_length_limited_code_is_optimal(counts, max_length):
    lengths = compute_code_lengths(np.array(counts), max_length).astype(int)
    candidates = np.array(list(product(range(1, max_length + 1), repeat=len(counts))))
    prefix_codes = candidates[(0.5**candidates).sum(axis=1) <= 1]
    assert lengths.max() <= max_length and (0.5**lengths).sum() == 1
    assert lengths @ counts == (prefix_codes @ counts).min()


def test_large_length_limit_matches_standard_huffman():
    counts = np.random.default_rng(2).integers(1, 1_000, 3_000)
    heap, expected_bits = sorted(counts.tolist()), 0
    while len(heap) > 1:
        merged = heapq.heappop(heap) + heapq.heappop(heap)
        expected_bits += merged
        heapq.heappush(heap, merged)
    assert compute_code_lengths(counts, 24) @ counts == expected_bits
    with pytest.raises(ValueError, match="3000 symbols"):
        compute_code_lengths(counts, 11)


def test_codes_are_canonical():
    code = CanonicalCode(np.array([3, 0, 1, 3, 2], np.uint8))
    assert code.codes.tolist() == [0b110, 0, 0b0, 0b111, 0b10]
    bits, checkpoints = code.encode(np.array([2, 0, 4, 3]), block_size=2)
    assert (bits, checkpoints.tolist()) == (bytes([0b0_110_10_11, 0b1_0000000]), [0, 4])


@hypothesis_settings
@given(st.lists(st.integers(0, 39), min_size=1, max_size=300), st.integers(1, 40))
def test_blocks_decode_independently(symbols, block_size):
    code = CanonicalCode(compute_code_lengths(2 ** np.arange(40), 24))
    bits, checkpoints = code.encode(np.array(symbols), block_size)
    blocks = code.decode(bits, checkpoints[::-1], block_size)[::-1]
    assert blocks.ravel()[: len(symbols)].tolist() == symbols


def test_documents_round_trip_in_order_across_shards(spark, tmp_path):
    rows = [
        (i * 7 % 50, generate_text(i * 10, i)) for i in range(50)
    ] + make_edge_case_rows()
    output_dir = str(tmp_path / "tokens")
    with tuned(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        write_token_files(
            documents(spark, rows),
            output_dir,
            Encoder(resolve_tokenizer_path(WORD_BPE), 1),
        )
    actual = read_token_files(spark, output_dir).orderBy("start").collect()
    token_ids = [np.frombuffer(row.ids, "<u4").tolist() for row in actual]

    non_null_doc_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in actual] == [*non_null_doc_ids, None, None]
    expected = zip(
        [row[0] for row in rows],
        reference_token_ids(WORD_BPE, [row[1] for row in rows]),
    )
    assert sorted(zip([row.doc_id for row in actual], token_ids), key=str) == sorted(
        expected, key=str
    )
    assert [row.n_tokens for row in actual] == list(map(len, token_ids))
    assert [row.start for row in actual] == np.cumsum(
        [0, *map(len, token_ids[:-1])]
    ).tolist()

    token_stream = np.concatenate(token_ids)
    for start, end in [(255, 258), (700, len(token_stream) + 5), (9, 9)]:
        assert (
            read_token_range(spark, output_dir, start, end).tolist()
            == token_stream[start:end].tolist()
        )
    shards = sorted((tmp_path / "tokens").glob("shard-*"))
    assert len(shards) > 1 and sum(
        shard.stat().st_size for shard in shards
    ) < 1.3 * len(token_stream)

    # Deliberately corrupt the last byte.
    content = shards[0].read_bytes()
    shards[0].write_bytes(content[:-1] + bytes([content[-1] ^ 1]))
    with pytest.raises(PySparkException, match="damaged frame"):
        read_token_files(spark, output_dir).collect()


@pytest.mark.parametrize("rows", [[], [(5, None)]], ids=["no document", "one symbol"])
def test_writes_minimal_inputs_and_rejects_overwrite(spark, tmp_path, rows):
    output_dir = str(tmp_path / "tokens")
    encoder = Encoder(resolve_tokenizer_path(WORD_BPE), 1)
    write_token_files(documents(spark, rows), output_dir, encoder)
    assert read_token_files(spark, output_dir).collect() == [
        (5, 0, 1, b"\1\0\0\0")
    ] * len(rows)
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, rows), output_dir, encoder)
