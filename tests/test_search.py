"""Tests for word positions, posting blocks and search against brute-force results on random text."""

import random
from functools import cache

from quillmeter.operators.index import build_posting_blocks, extract_word_positions
from quillmeter.operators.search import match_phrases, suggest_spellings
from quillmeter.session import tuned
from tests.support import SEARCH_SCHEMA, assert_rows, make_corpus


def test_phrase_matches_can_overlap_and_span_lines_and_blocks(spark):
    rng = random.Random(1)
    files = {
        path: [" ".join(rng.choices("abc", k=rng.randrange(4))) for _ in range(60)]
        for path in ("one", "two", None)
    }
    phrases = [rng.choices("abc", k=1 + search_id % 6) for search_id in range(40)]
    expected = []
    for path, lines in files.items():
        line_word_pairs = [
            (line_no, word)
            for line_no, line in enumerate(lines, 1)
            for word in line.split()
        ]
        line_numbers, words = map(list, zip(*line_word_pairs))
        for search_id, phrase in enumerate(phrases):
            starts = [
                pos
                for pos in range(len(words))
                if words[pos : pos + len(phrase)] == phrase
            ]
            expected += [
                (search_id, path, len(starts), line_numbers[pos]) for pos in starts[:1]
            ]

    searches = [
        (search_id, " ".join(phrase), None) for search_id, phrase in enumerate(phrases)
    ]
    positions_df = extract_word_positions(make_corpus(spark, files), lines_per_block=4)
    assert_rows(
        match_phrases(positions_df, spark.createDataFrame(searches, SEARCH_SCHEMA)),
        expected,
    )


@cache
def edits(one, other):
    if not one or not other:
        return len(one + other)
    substitution_cost = edits(one[1:], other[1:]) + (one[0] != other[0])
    return min(substitution_cost, edits(one[1:], other) + 1, edits(one, other[1:]) + 1)


def test_spelling_suggestions_match_brute_force_edit_distance(spark):
    rng = random.Random(2)
    words = ["".join(rng.choices("abñd", k=rng.randint(1, 9))) for _ in range(400)]
    word_counts = {word: rng.randint(1, 3) for word in words[:60]}
    expected = []
    for word in set(words) - word_counts.keys():
        distance, _, best_match = min(
            (edits(word, candidate), -word_counts[candidate], candidate)
            for candidate in word_counts
        )
        suggestion = (
            (best_match, distance, word_counts[best_match])
            if distance <= 2
            else (None, None, None)
        )
        expected.append((word, *suggestion))

    counts_df = spark.createDataFrame(
        list(word_counts.items()), "word string, total long"
    )
    searches_df = spark.createDataFrame([(1, " ".join(words), None)], SEARCH_SCHEMA)
    assert_rows(suggest_spellings(counts_df, searches_df), expected)


def test_posting_blocks_span_partition_boundaries(spark):
    doc_names = sorted(f"d{i}" for i in range(103))
    postings_df = spark.createDataFrame(
        [("el", name) for name in doc_names * 2], ["word", "document"]
    )
    with tuned(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        blocks = sorted(build_posting_blocks(postings_df, block_size=10).collect())
    assert [block[1:3] for block in blocks] == [
        *[(block_no, 10) for block_no in range(1, 11)],
        (11, 3),
    ]
    assert ", ".join(block.documents for block in blocks) == ", ".join(doc_names)
