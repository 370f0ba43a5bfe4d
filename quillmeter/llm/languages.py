"""Language identification using Cavnar and Trenkle's rank-order n-gram profiles.

A profile ranks the most frequent character n-grams of length 1 to 3, with a space marking word
boundaries. Each document is assigned the language with the smallest out-of-place distance.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from quillmeter.llm.arrays import (
    lowercase_code_points,
    find_matching_indices,
    slice_texts,
)
from quillmeter.llm.columns import sanitized_text
from quillmeter.operators.ranking import top_k_per_group
from quillmeter.session import add_package_to_worker_path

PROFILE_SIZE = 400
MAX_LANGUAGES = 1000
UNDETERMINED = "und"
CHARS_AT_ONCE = 512 << 10

# Bits per code point when packing an n-gram into a single integer.
_CODE_BITS = 21
_PREDICTION = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "margin": pa.float64()}
)


class LanguageProfiles:
    """Per-language n-gram profiles, ranked by descending frequency."""

    def __init__(self, ranked_ngrams: Mapping[str, Sequence[int]], size: int):
        self.size = size
        self.languages = sorted(ranked_ngrams)
        entries = [
            (ngram, language_idx, rank)
            for language_idx, language in enumerate(self.languages)
            for rank, ngram in enumerate(ranked_ngrams[language])
        ]
        columns = np.array(sorted(entries), np.int64).reshape(-1, 3).T
        self._grams, self._language_nos, self._ranks = columns.copy()

    def predict(self, text: str) -> tuple[str, float, float]:
        """Return the best language, its score from 0 to 1, and its margin over the runner-up."""
        ngrams, counts = count_ngrams(text)
        if not len(ngrams) or not self.languages:
            return UNDETERMINED, 0.0, 0.0
        doc_profile = ngrams[np.argsort(-counts, kind="stable")[: self.size]]
        doc_ranks, indices = find_matching_indices(self._grams, doc_profile)
        # N-grams missing from a language's profile incur the maximum penalty, so they score zero.
        scores = self.size - np.abs(doc_ranks - self._ranks[indices])
        totals = np.bincount(
            self._language_nos[indices], scores, len(self.languages) + 1
        )
        second_best, best = np.sort(totals)[-2:] / (len(doc_profile) * self.size)
        return self.languages[totals.argmax()], best, best - second_best


def fit_profiles(docs: DataFrame, size: int = PROFILE_SIZE) -> LanguageProfiles:
    """Build profiles of the top `size` n-grams per language from `docs` with a non-null `lang`.

    Frequency ties are broken by length, then code points. Every task holds all profiles in memory,
    so this raises `ValueError` if they total more than `MAX_LANGUAGES * size` entries.
    """
    add_package_to_worker_path(docs.sparkSession)
    counts = (
        docs.where(F.col("lang").isNotNull())
        .select(F.col("lang").cast("string"), sanitized_text().alias("text"))
        .mapInArrow(_count_ngrams_by_language, "lang string, gram long, count long")
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
    )
    max_entries = MAX_LANGUAGES * size
    entries = top_k_per_group(counts, ["lang"], [F.desc("count"), "gram"], size).take(
        max_entries + 1
    )
    if len(entries) > max_entries:
        raise ValueError(f"the column lang has over {MAX_LANGUAGES} values")
    ranked_ngrams: dict[str, list[int]] = {}
    for entry in sorted(entries, key=lambda entry: entry.place):
        ranked_ngrams.setdefault(entry.lang, []).append(entry.gram)
    return LanguageProfiles(ranked_ngrams, size)


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return `doc_id`, `lang_pred`, `score` and `margin`, using only each document's full text.

    The score is one minus the normalized out-of-place distance. Ties are broken by language name.
    Texts that are null or contain no letters get `und` and a score of zero, as do all texts when
    `profiles` is empty.

    There is one output row per input row, including duplicates and rows with null ids. Other
    columns are ignored, and empty input yields an empty result.
    """
    add_package_to_worker_path(docs.sparkSession)
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(profiles)

    @F.arrow_udf(from_arrow_type(_PREDICTION))
    def predict(texts: pa.Array) -> pa.Array:
        return pa.array(
            [broadcast_profiles.value.predict(text.as_py()) for text in texts],
            _PREDICTION,
        )

    return docs.select("doc_id", predict(sanitized_text()).alias("found")).select(
        "doc_id", "found.*"
    )


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams of `text` in ascending order, and their counts."""
    code_points = lowercase_code_points(f" {text}  ", str.isalpha)
    chunk_counts = [
        np.unique(
            _extract_ngrams(code_points[start : start + CHARS_AT_ONCE + 2]),
            return_counts=True,
        )
        for start in range(0, len(code_points) - 2, CHARS_AT_ONCE)
    ]
    if len(chunk_counts) == 1:
        return chunk_counts[0]
    ngrams, counts = np.concatenate(chunk_counts, axis=1)
    distinct_ngrams, inverse = np.unique(ngrams, return_inverse=True)
    return distinct_ngrams, np.bincount(inverse, counts).astype(np.int64)


def _extract_ngrams(code_points: np.ndarray) -> np.ndarray:
    """Extract n-grams starting before the last two code points. N-grams never span two words."""
    is_letter = code_points != 0
    unigrams = np.maximum(code_points, ord(" ")).astype(np.int64)
    bigrams = unigrams[:-2] << _CODE_BITS | unigrams[1:-1]
    trigrams = bigrams << _CODE_BITS | unigrams[2:]
    first_mask = is_letter[:-2]
    second_mask = is_letter[1:-1]
    return np.concatenate(
        [
            unigrams[:-2][first_mask],
            bigrams[first_mask | second_mask],
            trigrams[second_mask],
        ]
    )


def _count_ngrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for chunk in slice_texts(texts, CHARS_AT_ONCE):
                ngrams, counts = count_ngrams(" ".join(texts[chunk].to_pylist()))
                labels = pa.repeat(language, len(ngrams))
                yield pa.record_batch({"lang": labels, "gram": ngrams, "count": counts})
