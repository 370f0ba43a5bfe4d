"""Test quality metrics against a Python reference, and filtering on synthetic low-quality text."""

import random
import re
from collections import Counter

from quillmeter.llm.quality import assess_quality, fit_log_ratios, filter_by_quality
from tests.llm.support import documents, make_edge_case_rows, generate_text
from tests.support import assert_rows, get_physical_plan

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_metrics(text):
    words = WORD_PATTERN.findall(text := text or "")
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[pos : pos + 8]) for pos in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        pos + n
        for pos, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(8)
    }
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    num_symbols, num_dup_lines = len(re.findall("[#*$%&|<>]", text)), len(lines) - len(
        set(lines)
    )
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        num_dup_lines,
        len(repeated),
        failed,
    )


def test_uses_only_heuristics_when_trusted_corpus_is_empty(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "a ", "b ", "b\n", "\n", " \r\n", "#|<", "😀 ", "\x0b"]
    rows = [
        (i, "".join(rng.choices(fragments, k=i))) for i in range(300)
    ] + make_edge_case_rows()
    passage = "1 2 3 4 5 6 7 8 9"
    rows += [(n, f"{passage} {generate_text(n, n)} {passage}") for n in (41, 42)]
    docs = documents(spark, rows)
    result = assess_quality(docs, fit_log_ratios(docs, docs.limit(0)))
    expected_metrics = [(doc_id, *reference_metrics(text)) for doc_id, text in rows]
    assert_rows(result, [(*row, not row[-1], 0.0) for row in expected_metrics])
    assert [row[-1] for row in expected_metrics[-2:]] == [True, False]


def test_drops_out_of_distribution_text_and_keeps_unseen_clean_text(spark):
    clean = [(i, generate_text(150, i)) for i in range(300)]
    # Synthetic noise that passes the heuristics: menus, exclamations, symbols and repeated words.
    separators = [" | ", "!! ", "### "]
    noisy = [
        (-i, generate_text(150, i + 500).replace(" ", separators[i % 3]))
        for i in range(1, 31)
    ]
    noisy += [
        (-i, re.sub(r"(\S+\s)", r"\1" * 5, generate_text(30, i + 500)))
        for i in range(31, 41)
    ]
    docs = documents(spark, clean + noisy)
    result = filter_by_quality(
        docs, fit_log_ratios(docs, documents(spark, clean[:100]))
    )
    assert result.columns == docs.columns
    assert_rows(result["doc_id", "text"], clean)
    assert not re.search(
        "Python|Arrow|Pandas|Exchange",
        get_physical_plan(result).replace("PythonRDD", ""),
    )
    assert get_physical_plan(result).count("regexp_extract_all(text") == 2


def test_score_is_mean_log_ratio_and_threshold_is_inclusive(spark):
    docs = documents(spark, [(1, generate_text(20, 1)), (2, generate_text(2_000, 2))])
    result = assess_quality(docs, [-0.25] * 8, threshold=-0.25)
    assert_rows(result["kept", "log_ratio"], [(True, -0.25)] * 2)
