"""Test rank-order language profiles against a pure-Python n-gram implementation."""

from collections import Counter

import pytest

from quillmeter.llm import languages
from quillmeter.llm.languages import count_ngrams, fit_profiles, identify_languages
from tests.llm.support import documents, make_edge_case_rows, generate_text
from tests.support import assert_rows

TRAINING_TEXTS = {
    "de": "Über den Dächern der Stadt ziehen die Wolken, und niemand weiß, wohin sie gehen.",
    "en": "Over the roofs of the town the clouds are moving, and nobody knows where they go.",
    "es": "Sobre los tejados de la ciudad pasan las nubes, y nadie sabe adónde van ellas.",
    "zh": "云从城市的屋顶上飘过，没有人知道它们去哪里。",
}
PROFILE_SIZE = 60


def reference_profile(text):
    words = "".join(c.lower()[0] if c.isalpha() else " " for c in text or "").split()
    counts = Counter(
        f" {word} "[pos : pos + n]
        for word in words
        for n in (1, 2, 3)
        for pos in range(len(word) + 3 - n)
    )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[
        :PROFILE_SIZE
    ]


def reference_prediction(text):
    if not (doc_profile := reference_profile(text)):
        return "und", 0.0

    def rank_distance(language):
        profile = reference_profile(TRAINING_TEXTS[language])
        return sum(
            abs(rank - profile.index(g)) if g in profile else PROFILE_SIZE
            for rank, g in enumerate(doc_profile)
        )

    nearest = min(TRAINING_TEXTS, key=rank_distance)
    return nearest, 1 - rank_distance(nearest) / (len(doc_profile) * PROFILE_SIZE)


def test_predicts_language_with_smallest_rank_distance(spark):
    training_rows = [
        (None, text, language) for language, text in TRAINING_TEXTS.items()
    ] * 2
    training_rows += [
        (1, generate_text(500, 1), None),
        (2, None, "en"),
        (3, "123", "xx"),
    ]
    profiles = fit_profiles(
        documents(spark, training_rows, ", lang string"), PROFILE_SIZE
    )
    held_out = [
        "Wo sind die Kinder der Stadt?",
        "Where are the others?",
        "Las nubes de los días",
    ]
    held_out.append("城市")
    rows = [*enumerate([*held_out, "42 ½ _!", "ж"]), *make_edge_case_rows()]
    predictions = identify_languages(documents(spark, rows), profiles).drop("margin")
    assert_rows(
        predictions, [(doc_id, *reference_prediction(text)) for doc_id, text in rows]
    )
    assert [profiles.predict(text)[0] for text in held_out] == list(TRAINING_TEXTS)


def test_chunking_preserves_ngram_counts(monkeypatch):
    text = generate_text(300, 1)
    expected = count_ngrams(text)
    monkeypatch.setattr(languages, "CHARS_AT_ONCE", 7)
    assert [arr.tolist() for arr in count_ngrams(text)] == [
        arr.tolist() for arr in expected
    ]


def test_predicts_undetermined_without_training_data(spark):
    assert fit_profiles(documents(spark, [], ", lang string")).predict("text") == (
        "und",
        0,
        0,
    )


def test_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(languages, "MAX_LANGUAGES", 3)
    training_rows = [
        (None, text, language) for language, text in TRAINING_TEXTS.items()
    ]
    with pytest.raises(ValueError, match="over 3 values"):
        fit_profiles(documents(spark, training_rows, ", lang string"), 5)
