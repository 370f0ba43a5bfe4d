"""Test license detection on exact, edited and reordered notices."""

import random
import re

import pytest

from quillmeter.llm.license_templates import BASE_PHRASES, TEMPLATES
from quillmeter.llm.licenses import align_hits, scan_licenses
from tests.llm.support import documents, make_edge_case_rows, generate_text
from tests.support import assert_rows

LONGEST_TEMPLATE_INDEX = max(range(len(TEMPLATES)), key=lambda i: len(TEMPLATES[i][1]))


def reference_tokenize(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def test_finds_all_contiguous_base_phrase_matches(spark):
    fragments = (
        "cc CC by By all rights RESERVED general public license é 1 _ - \n".split(" ")
    )
    fragments += ["all rights reserved", "General-Public_License", "cc by", "lİcense"]
    rng = random.Random(1)
    rows = [
        (i, " ".join(rng.choices(fragments, k=i))) for i in range(80)
    ] + make_edge_case_rows()
    rows += [(99, "cc by " * 3_000)] * 2

    def find_matches(words):
        phrases = [(label, phrase.split()) for label, phrase in BASE_PHRASES]
        return [
            (pos, pos + len(phrase), i, label, 1.0)
            for pos in range(len(words))
            for i, (label, phrase) in enumerate(phrases)
            if words[pos : pos + len(phrase)] == phrase
        ]

    result = scan_licenses(documents(spark, rows), BASE_PHRASES).collect()
    expected = [
        (doc_id, len(reference_tokenize(text)), find_matches(reference_tokenize(text)))
        for doc_id, text in rows
    ]
    actual = [
        (row.doc_id, row.n_words, list(map(tuple, row.notices))) for row in result
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_alignment_tolerates_small_edits_but_not_reordering(spark):
    notice = reference_tokenize(TEMPLATES[LONGEST_TEMPLATE_INDEX][1])
    prefix = reference_tokenize(generate_text(30, 1))
    size = len(notice)
    reordered = [notice[pos ^ 4] for pos in range(size // 8 * 8)]
    variants = [
        notice,
        notice[:12] + ["added", "words"] + notice[12:30] + notice[31:],
        notice + prefix + notice,
        reordered,
        notice[: size // 2],
    ]
    docs = documents(
        spark, [(i, " ".join(prefix + words)) for i, words in enumerate(variants)]
    )
    result = scan_licenses(docs).selectExpr("doc_id", "inline(notices)")
    assert_rows(
        result.filter(result.template == LONGEST_TEMPLATE_INDEX).drop("template"),
        [
            (0, 30, 30 + size, "mit", 1.0),
            (1, 30, 31 + size, "mit", (size - 1) / size),
            (2, 30, 30 + size, "mit", 1.0),
            (2, 60 + size, 60 + 2 * size, "mit", 1.0),
        ],
    )


def test_templates_match_own_text_but_not_unrelated_text(spark):
    rows = [
        (i, f"{generate_text(9, i)} {text.upper()}")
        for i, (_, text) in enumerate(TEMPLATES)
    ]
    for row in scan_licenses(
        documents(spark, [*rows, (None, generate_text(5_000, 1))])
    ).collect():
        exact_matches = {notice.template for notice in row.notices if notice.score == 1}
        assert row.doc_id in exact_matches or (row.doc_id is None and not row.notices)


def test_alignment_tolerates_outlier_hit():
    assert align_hits([[10, 0], [11, 1], [12, 9], [14, 3], [15, 4]], width=3) == (
        10,
        18,
        7,
    )


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="needs a word"):
        scan_licenses(documents(spark, []), [("none", "...")])
