"""Test length bucketing against a brute-force search, and verify the resulting batches."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quillmeter.llm.packing import (
    find_optimal_bucket_bounds,
    pack_documents,
    build_padded_batches,
    plan_batches,
)
from quillmeter.llm.tokenizing import Encoder, resolve_tokenizer_path
from quillmeter.session import tuned
from tests.llm.support import (
    WORD_BPE,
    documents,
    reference_token_ids,
    make_edge_case_rows,
)
from tests.support import assert_rows


def padding(histogram, bounds):
    return sum(
        n * (min(b for b in bounds if b >= size) - size)
        for size, n in histogram.items()
    )


def brute_force_min_padding(histogram, num_buckets):
    *shorter, longest = sorted(histogram)
    candidate_bounds = combinations(shorter, min(num_buckets - 1, len(shorter)))
    return min(padding(histogram, [*bounds, longest]) for bounds in candidate_bounds)


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 50), min_size=1, max_size=12),
    st.integers(1, 6),
)
def test_bucket_bounds_minimize_padding(histogram, buckets):
    bounds = find_optimal_bucket_bounds(histogram, buckets)
    assert bounds == sorted(set(bounds)) and len(bounds) <= buckets
    assert padding(histogram, bounds) == brute_force_min_padding(histogram, buckets)


def test_plan_assigns_each_token_once_and_fills_batches(spark):
    rng = random.Random(1)
    rows = [(doc_id, rng.choice([7, 7, rng.randrange(1, 70)])) for doc_id in range(600)]
    rows += [(None, 5), (None, 5), (3, 9), (3, 9), (700, None), (701, 0), (702, 1_000)]
    indexed_rows = [(i, *row) for i, row in enumerate(rows)]
    lengths = spark.createDataFrame(indexed_rows, "row long, doc_id long, n_tokens int")
    limits = {"max_length": 20, "bucket_count": 4, "token_budget": 90}
    with tuned(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        plan = plan_batches(lengths, **limits).collect()

    chunks = [
        (doc_id, pos, min(20, n - pos))
        for doc_id, n in rows
        for pos in range(0, n or 0, 20)
    ]
    assert Counter(chunk[1:4] for chunk in plan) == Counter(chunks)
    histogram = Counter(size for *_, size in chunks)
    assert sum(chunk.padding for chunk in plan) == brute_force_min_padding(histogram, 4)
    assert min(chunk.padding for chunk in plan) == 0

    batches = Counter(
        (chunk.batch_id, chunk.bucket, chunk.padded_length) for chunk in plan
    )
    assert sorted(batch_id for batch_id, *_ in batches) == list(range(len(batches)))
    slots = [
        (batch_id, slot) for (batch_id, *_), n in batches.items() for slot in range(n)
    ]
    assert sorted((chunk.batch_id, chunk.slot) for chunk in plan) == sorted(slots)
    assert all(n * length <= 90 for (*_, length), n in batches.items())
    underfilled = [
        bucket for (_, bucket, length), n in batches.items() if (n + 1) * length <= 90
    ]
    assert len(underfilled) == len(set(underfilled))
    assert_rows(plan_batches(lengths.repartition(5), **limits), plan)


def test_padded_batches_preserve_document_tokens(spark):
    encoder = Encoder(resolve_tokenizer_path(WORD_BPE), 1)
    rows = make_edge_case_rows()
    expected = Counter(
        (doc_id, *ids[pos : pos + 100])
        for (doc_id, _), ids in zip(
            rows, reference_token_ids(WORD_BPE, [text for _, text in rows])
        )
        for pos in range(0, len(ids), 100)
    )
    chunks = pack_documents(
        documents(spark, rows), encoder, max_length=100, bucket_count=3
    )
    actual = Counter()
    for batch in build_padded_batches(chunks, encoder, pad_id=258).collect():
        matrix = np.frombuffer(batch.input_ids, encoder.id_type).reshape(
            -1, batch.padded_length
        )
        for doc_id, length, ids in zip(
            batch.doc_ids, batch.lengths, matrix.tolist(), strict=True
        ):
            actual[doc_id, *ids[:length]] += 1
            assert set(ids[length:]) <= {258}
    assert actual == expected


def test_rejects_token_budget_below_max_length(spark):
    with pytest.raises(ValueError, match="token_budget"):
        plan_batches(spark.range(1), max_length=10, token_budget=9)
