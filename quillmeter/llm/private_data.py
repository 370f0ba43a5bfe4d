"""Detect and redact personally identifiable information (PII) using weak supervision.

1. Regexes extract candidate spans, and the labeling functions in `private_labelers` vote on each.
2. Expectation-maximisation (EM) estimates each labeler's accuracy from their agreement.
3. A logistic regression classifier is trained on the resulting soft labels. It also uses entity
   type and shape features, so it can classify spans where the labelers abstain or disagree.

Spark counts each combination of votes and shape features across the corpus. There are at most a
few thousand combinations, and training needs only those counts. Documents are processed with
built-in Spark functions only.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quillmeter.llm.columns import let, text_digest, sanitized_text, join_text_results
from quillmeter.llm.logistic import fit_logistic, sigmoid
from quillmeter.llm.private_labelers import ENTITY_TYPES, LABELERS, EntityType, Span
from quillmeter.scratch import materialize

CONTEXT_CHARS = 40
EM_STEPS = 100

# Each labeler has a prior of 80% accuracy over 20 votes. Estimates are clipped to stay above
# chance and below 100%, which makes the two classes identifiable without ground-truth labels.
PRIOR_ACCURACY, PRIOR_VOTES = 0.8, 20
ACCURACY_RANGE = 0.6, 0.98

_FEATURE_PATTERNS = {
    "has_digit": "[0-9]",
    "has_upper_case": r"\p{Lu}",
    "has_separator": r"[^\p{L}\p{N}]",
    "is_long": "^.{20}",
}


@dataclass(frozen=True)
class SpanModel:
    """Estimated labeler accuracies and classifier feature weights."""

    accuracies: Mapping[str, float]
    weights: Mapping[str, float]


def detect_pii(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and the detected PII `spans` for each row of `docs`.

    Each span has `kind`, `start`, `end` and `probability`. Offsets are zero-based code point
    positions with an exclusive end. Spans are sorted in `ENTITY_TYPES` order, then by start
    offset. Spans of different entity types may overlap. Null and empty texts have no spans.

    Long texts are not truncated. Every input row produces one output row, including duplicates
    and rows with a null ID. Other columns are ignored, and empty input returns no rows.
    """
    spans = F.sort_array(
        F.collect_list(F.struct("kind_no", "start", "end", "probability"))
    )
    spans_by_text = (
        _detect_pii_spans(docs).groupBy("text_key").agg(spans.alias("spans"))
    )

    def with_type_name(span: Column) -> Column:
        fields = [span[name].alias(name) for name in ("start", "end", "probability")]
        return F.struct(_entity_type_name(span["kind_no"]).alias("kind"), *fields)

    return join_text_results(docs, spans_by_text, F.col("doc_id")).select(
        "doc_id",
        F.coalesce(F.transform("spans", with_type_name), F.array()).alias("spans"),
    )


def redact_pii(docs: DataFrame) -> DataFrame:
    """Replace each PII span in `text` with an entity type placeholder, such as `[EMAIL]`.

    Overlapping spans are merged into one placeholder with the first span's type. Null texts and
    texts without PII are unchanged.

    No rows are added or dropped, regardless of ID, and other columns pass through unchanged.
    """
    span_window = Window.partitionBy("text_key").orderBy(
        "start", F.desc("end"), "kind_no"
    )
    max_prev_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    edit = F.when(
        F.col("start") >= F.col("covered"), F.struct("covered", "start", "kind_no")
    )
    edits = (
        _detect_pii_spans(docs)
        .withColumn("covered", F.coalesce(max_prev_end, F.lit(0)))
        .groupBy("text_key")
        .agg(
            F.sort_array(F.collect_list(edit)).alias("cuts"), F.max("end").alias("tail")
        )
    )

    def apply_edits(characters: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(characters, start + 1, end - start), "")

        def redact_segment(edit: Column) -> Column:
            placeholder = F.format_string(
                "[%s]", F.upper(_entity_type_name(edit["kind_no"]))
            )
            return F.concat(slice_text(edit["covered"], edit["start"]), placeholder)

        redacted_prefix = F.array_join(F.transform("cuts", redact_segment), "")
        return F.concat(redacted_prefix, slice_text(F.col("tail"), F.size(characters)))

    text = F.col("row.text")
    text = F.when(F.col("cuts").isNull(), text).otherwise(
        let(F.split(text, ""), apply_edits)
    )
    rows = join_text_results(docs, edits, F.struct("*").alias("row"))
    return rows.select(F.inline(F.array(F.col("row").withField("text", text))))


def label_candidates(docs: DataFrame) -> DataFrame:
    """Return the candidate spans of each distinct text, with labeler votes and shape features.

    Duplicate texts are deduplicated before the shuffle, so no group exceeds one text's spans.
    """
    matches = F.concat(
        *[_matches(F.col("text"), i, kind) for i, kind in enumerate(ENTITY_TYPES)]
    )
    span = Span(F.col("value"), F.col("before"), F.col("after"))

    def apply_labeler(labeler) -> Column:
        votes_by_kind = [
            F.when(F.col("kind_no") == i, labeler(kind, span))
            for i, kind in enumerate(ENTITY_TYPES)
        ]
        return F.coalesce(*votes_by_kind)

    match_window = Window.partitionBy("text_key", "kind_no").orderBy("match_no")
    end = F.sum(F.col("gap") + F.col("length")).over(match_window).cast("int")
    return (
        docs.select(sanitized_text().alias("text"))
        .select(text_digest(), matches.alias("matches"))
        .select("text_key", F.inline_outer("matches"))
        .filter(span.value.isNotNull())
        .select(
            *["text_key", "kind_no", "match_no", "gap"],
            F.length(span.value).alias("length"),
            *[apply_labeler(labeler).alias(name) for name, labeler in LABELERS.items()],
            *[
                span.value.rlike(pattern).cast("int").alias(name)
                for name, pattern in _FEATURE_PATTERNS.items()
            ],
        )
        .distinct()
        .withColumns({"start": end - F.col("length"), "end": end})
        .drop("match_no", "gap", "length")
    )


def fit_span_model(candidates: DataFrame) -> SpanModel:
    """Fit a model on the output of `label_candidates`, skipping rows where all labelers abstain."""
    features = _feature_columns()
    groups = candidates.groupBy(*features.values()).count().collect()
    table = np.array(sorted(groups), float).reshape(-1, len(features) + 1)
    table = table[table[:, : len(LABELERS)].any(axis=1)]
    feature_matrix = table[:, :-1]
    counts = table[:, -1]
    accuracies, soft_labels = estimate_accuracies(
        feature_matrix[:, : len(LABELERS)], counts
    )
    weights = fit_logistic(
        feature_matrix, soft_labels, counts, _prior_weights(accuracies), pull=1.0
    )
    return SpanModel(
        dict(zip(LABELERS, accuracies.tolist())), dict(zip(features, weights.tolist()))
    )


def estimate_accuracies(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy and each row's PII probability using EM.

    Each row of `votes` holds 1, -1 or 0 per labeler, and `counts` holds the row frequencies.
    Assumes independent labeler errors and a uniform class prior.
    """
    accuracies = np.full(votes.shape[1], PRIOR_ACCURACY)
    for _ in range(EM_STEPS):
        posteriors = sigmoid(votes @ np.log(accuracies / (1 - accuracies)))
        correct = (counts * posteriors) @ (votes > 0) + (counts * (1 - posteriors)) @ (
            votes < 0
        )
        estimates = (correct + PRIOR_ACCURACY * PRIOR_VOTES) / (
            counts @ (votes != 0) + PRIOR_VOTES
        )
        accuracies = np.clip(estimates, *ACCURACY_RANGE)
    return accuracies, posteriors


def classify_spans(
    candidates: DataFrame, model: SpanModel, threshold: float = 0.55
) -> DataFrame:
    """Return the candidates classified as PII, with their predicted `probability`.

    For `decisive` entity types, the format check alone accepts or rejects the candidate.
    """
    logit = sum(
        model.weights[name] * feature for name, feature in _feature_columns().items()
    )
    is_decisive = F.col("kind_no").isin(
        [i for i, kind in enumerate(ENTITY_TYPES) if kind.decisive]
    )
    is_pii = F.when(is_decisive, F.col("format") > 0).otherwise(
        F.col("probability") > threshold
    )
    scored = candidates.withColumn("probability", 1 / (1 + F.exp(-logit)))
    return scored.filter(is_pii).select(
        "text_key", "kind_no", "start", "end", "probability"
    )


def _detect_pii_spans(docs: DataFrame) -> DataFrame:
    candidates = materialize(label_candidates(docs), "candidate_spans")
    return classify_spans(candidates, fit_span_model(candidates))


def _matches(text: Column, kind_index: int, kind: EntityType) -> Column:
    """Extract an entity type's leftmost matches, each with its context and preceding gap length."""

    def build_match_structs(matches: Column, gaps: Column) -> Column:
        return F.transform(
            matches,
            lambda value, i: F.struct(
                F.lit(kind_index).alias("kind_no"),
                i.alias("match_no"),
                value.alias("value"),
                F.length(gaps[i]).alias("gap"),
                F.substring(gaps[i], -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"),
                F.substring(gaps[i + 1], 1, 1).alias("after"),
            ),
        )

    def add_context(matches: Column) -> Column:
        gaps = F.when(F.size(matches) > 0, F.split(text, kind.pattern))
        return let(gaps, lambda bound_gaps: build_match_structs(matches, bound_gaps))

    return let(F.regexp_extract_all(text, F.lit(kind.pattern), 0), add_context)


def _feature_columns() -> dict[str, Column]:
    """Return the classifier's feature columns, with the labeler votes first."""
    one_hot = {
        f"is_{kind.name}": F.col("kind_no") == i for i, kind in enumerate(ENTITY_TYPES)
    }
    columns = {name: F.col(name) for name in [*LABELERS, *_FEATURE_PATTERNS]}
    return {
        name: value.cast("int").alias(name)
        for name, value in (columns | one_hot).items()
    }


def _prior_weights(accuracies: np.ndarray) -> np.ndarray:
    """Return priors that keep the classifier close to the weighted vote when data is scarce."""
    return np.pad(
        np.log(accuracies / (1 - accuracies)),
        (0, len(_FEATURE_PATTERNS) + len(ENTITY_TYPES)),
    )


def _entity_type_name(kind_index: Column) -> Column:
    return F.lit([kind.name for kind in ENTITY_TYPES])[kind_index]
