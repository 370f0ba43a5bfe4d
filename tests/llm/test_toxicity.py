"""Tests for the attack grammar and toxicity lexicon. All abusive text is synthetic test data."""

import random

import pytest

from quillmeter.llm.toxic_grammar import WordClass, build_attack_grammar, build_cascade
from quillmeter.llm.toxicity import (
    ClauseMatcher,
    ToxicityModel,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.support import documents, make_edge_case_rows, generate_text

LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.mark.parametrize(
    ("text", "weights"),
    [
        ("What an IDIOT", [1]),
        ("You are an idiot", [3]),
        ("Idiots like you", [3]),
        ("You stupid idiot, you moron", [9]),
        ("You are not an idiot", []),
        ("You aren’t a stupid idiot", []),
        ("It is not. You idiot!", [3]),
        ("She said you are an idiot", [0.3]),
        ("That idiot said so", [1]),
        ("I will hurt you", [3]),
        ("I will never hurt you", []),
        ("It will hurt. You know that", []),
        ("Did it hurt you?", []),
        ("He wrote that he is going to kill you", [0.3]),
        ("you idiot " * 2_000, [6_000]),
    ],
    ids=lambda value: str(value)[:40],
)
def test_scores_at_clause_level(text, weights):
    assert [clause[2] for clause in ClauseMatcher({}).clauses(text)] == pytest.approx(
        weights
    )


def test_returns_clause_offsets_and_requires_suffix_after_stem():
    matcher = ClauseMatcher({"grum*": 0.5})
    assert list(matcher.clauses("İ 😀 grum. A Grumbo! Fine")) == [(9, 18, 0.5)]


def test_composed_transducer_matches_sequential_cascade():
    def run_transducer(transducer, symbols):
        state, total_weight, outputs = 0, 1.0, []
        for symbol in symbols:
            state, output, weight = transducer.arcs[state][symbol]
            total_weight *= weight
            outputs.append(output)
        return outputs, total_weight

    rng = random.Random(1)
    grammar = build_attack_grammar()
    transducers = build_cascade()
    for _ in range(2_000):
        clause = rng.choices(list(WordClass)[: WordClass.THREAT], k=10)
        symbols, total_weight = clause, 1.0
        for transducer in transducers:
            symbols, weight = run_transducer(transducer, symbols)
            total_weight *= weight
        assert run_transducer(grammar, clause) == (symbols, pytest.approx(total_weight))


def test_learns_insult_stems_for_unknown_language(spark):
    def make_text(doc_id):
        words = generate_text(40 + doc_id % 200, doc_id).split()
        if doc_id % 7 == 0:
            words[5], words[25] = f"zyx{words[5]}", f"quarv{words[25]}"
        return " ".join([*words, "quart" * (doc_id % 20 == 0)])

    rows = [(doc_id, make_text(doc_id)) for doc_id in range(700)]
    labels = [(doc_id, int(doc_id % 7 == 0)) for doc_id in range(500)] + [
        (0, 0),
        (1, None),
        (None, 1),
    ]
    docs_df = documents(spark, rows + make_edge_case_rows())
    model = fit_toxicity(
        docs_df, spark.createDataFrame(labels, LABEL_SCHEMA), max_labelled=400
    )
    assert set(model.insults) == {"zyx*", "quarv*"}
    scores = score_toxicity(docs_df, model).collect()
    assert len(scores) == docs_df.count() and all(0 <= row.score <= 1 for row in scores)
    assert sorted(row.doc_id for row in scores if row.score >= 0.5) == list(
        range(0, 700, 7)
    )


@pytest.mark.parametrize(
    "labels", [[], [(1, 1)], [(2, 0)]], ids=["none", "toxic", "harmless"]
)
def test_falls_back_to_seed_lexicon_with_few_labels(spark, labels):
    docs_df = documents(spark, [(1, "You idiot"), (2, "You are not a fool"), (3, None)])
    model = fit_toxicity(docs_df, spark.createDataFrame(labels, LABEL_SCHEMA))
    assert labels or model == ToxicityModel()
    assert [row.score >= 0.5 for row in score_toxicity(docs_df, model).collect()] == [
        1,
        0,
        0,
    ]
