"""Test benchmark decontamination against a brute-force sliding-window comparison."""

import random

import numpy as np
import pytest

from quillmeter.llm import window_index
from quillmeter.llm.decontamination import drop_contaminated, find_contamination
from quillmeter.llm.shingles import extract_word_shingles
from quillmeter.llm.window_index import MatchRule, WindowIndex
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, get_physical_plan

ITEM_SCHEMA = "item_id long, text string"


def reference_simhash(shingles):
    signs = [
        [1 if value >> bit & 1 else -1 for bit in range(64)] for value, _ in shingles
    ]
    return np.array([weight for _, weight in shingles]) @ signs > 0


def reference_similarity(left, right):
    counts = [
        (shingle[1], left.count(shingle), right.count(shingle))
        for shingle in {*left, *right}
    ]
    return sum(w * min(a, b) for w, a, b in counts) / sum(
        w * max(a, b) for w, a, b in counts
    )


def reference_matches(texts, items, rule):
    def get_shingles(text):
        shingles = extract_word_shingles([text], rule.shingle_words)
        return list(zip(shingles.hashes.tolist(), shingles.weights.tolist()))

    for text_idx, text in enumerate(map(get_shingles, texts)):
        for item_idx, item in enumerate(map(get_shingles, items)):
            windows = [
                text[pos : pos + len(item)] for pos in range(len(text) - len(item) + 1)
            ]
            matches = [
                (similarity, -pos)
                for pos, window in enumerate(windows)
                if (similarity := reference_similarity(window, item))
                >= rule.min_similarity
                and (reference_simhash(window) != reference_simhash(item)).sum()
                <= rule.radius
            ]
            if matches:
                similarity, start = max(matches)[0], -max(matches)[1]
                end = start + len(item) + rule.shingle_words - 1
                yield text_idx, item_idx, start, end, similarity


@pytest.mark.parametrize(
    "rule", [MatchRule(), MatchRule(2, 9, 0.5), MatchRule(3, 24, 0.3)]
)
def test_index_search_matches_brute_force(monkeypatch, rule):
    monkeypatch.setattr(window_index, "WINDOWS_AT_ONCE", 50)
    monkeypatch.setattr(window_index, "CANDIDATES_AT_ONCE", 7)
    rng = random.Random(1)
    items = [
        generate_text(size, i, vocabulary=40)
        for i, size in enumerate([5, 14, 14, 30, 55, 60])
    ]
    texts = []
    for i in range(36):
        words = items[i % len(items)].split()
        for _ in range(i // 12):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randrange(2)] = ["new"]
        texts.append(
            " ".join(
                [generate_text(i, i + 50, 40), *words, generate_text(i % 5, i + 90, 40)]
            )
        )
    expected = list(reference_matches(texts, items, rule))
    assert WindowIndex(items, rule).search(texts) == expected
    assert (
        sum(match[-1] == 1 for match in expected) >= 12
        and min(m[-1] for m in expected) < 1
    )


def test_shingle_hashes_ignore_case_punctuation_and_position():
    shingles = extract_word_shingles(["Él dijo: “sí”", "", "no", "ya él—DIJO sí."], 2)
    assert (shingles.texts.tolist(), shingles.places.tolist()) == (
        [0, 0, 3, 3, 3],
        [0, 1, 0, 1, 2],
    )
    assert shingles.weights.tolist() == [6, 6, 4, 6, 6]
    assert (
        list(shingles.hashes[:2]) == list(shingles.hashes[3:])
        and len(set(shingles.hashes)) == 3
    )


@pytest.mark.parametrize("shard_chars", [400, 1 << 20])
def test_finds_and_drops_contaminated_documents(spark, shard_chars):
    first = generate_text(14, 1)
    second = generate_text(60, 2)
    items = [
        (1, first),
        (1, first),
        (None, second),
        (3, None),
        (4, ""),
        (5, "too short"),
    ]
    benchmark = with_conflicting_columns(spark.createDataFrame(items, ITEM_SCHEMA))
    contaminated_rows = [
        (1, first.upper()),
        (2, f"{generate_text(70_000, 3)} {second} {first} {first}"),
    ]
    unmatched_rows = [(3, second[:150]), (4, second[150:]), (5, "too short")]
    docs = documents(spark, contaminated_rows + unmatched_rows + make_edge_case_rows())

    result = find_contamination(docs, benchmark, shard_chars=shard_chars)
    assert_rows(
        result.selectExpr("doc_id", "inline(matches)"),
        [
            (1, 1, 0, 14, 1.0),
            (2, None, 70_000, 70_060, 1.0),
            (2, 1, 70_060, 70_074, 1.0),
        ],
    )
    clean_docs = drop_contaminated(docs, benchmark, shard_chars=shard_chars)
    assert clean_docs.columns == docs.columns and ") Exchange" not in get_physical_plan(
        clean_docs
    )
    assert_rows(clean_docs["doc_id", "text"], unmatched_rows + make_edge_case_rows())


def test_empty_benchmark_drops_no_documents(spark):
    docs = documents(spark, make_edge_case_rows())
    assert (
        drop_contaminated(docs, spark.createDataFrame([], ITEM_SCHEMA)).count()
        == docs.count()
    )
