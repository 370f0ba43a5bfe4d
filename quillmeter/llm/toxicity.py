"""Score document toxicity from the weighted clauses matched by a finite-state attack grammar.

The grammar's lexicon is seeded with a few common words. Labelled documents are used to learn more
insults (words and stems) in their own languages and to calibrate the toxicity score.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from quillmeter.llm.columns import text_digest, sanitized_text
from quillmeter.llm.logistic import fit_logistic
from quillmeter.llm.toxic_grammar import WordClass, build_attack_grammar
from quillmeter.operators.ranking import top_k_per_group
from quillmeter.operators.skew import broadcast_if_small, materialize_for_join
from quillmeter.scratch import materialize
from quillmeter.session import add_package_to_worker_path

MAX_LABELLED = 50_000
MAX_CACHED_WORDS = 500_000
STEM_LENGTHS = range(3, 9)
MIN_PRECISION = 0.6
VOTES_PER_TEXT = 2
MIN_VOTES = 2

# Common words of each class in English, Spanish, French and German. A trailing `*` marks a stem.
SEED_WORDS = {
    WordClass.INSULT: "asshole* bastard bitch cretin dumbass fool idiot idiot* imbecile jerk loser "
    "losers moron morons scum scumbag stupid estúpido imbécil gilipollas abruti connard crétin "
    "imbécile arschloch dummkopf trottel",
    WordClass.VIOLENCE: "beat burn destroy hurt kill murder punch shoot stab strangle matar golpear "
    "tuer frapper töten schlagen umbringen",
    WordClass.INTENT: "will shall gonna going i'll we'll voy vamos vais allons werde werden",
    WordClass.TARGET: "you you're your yourself tú eres usted tu toi vous dich dir bist euch",
    WordClass.NEGATION: "not never nobody aren't isn't wasn't don't won't wouldn't nunca jamás pas "
    "jamais nicht kein keine niemals",
    WordClass.REPORT: "said says called calls wrote quoted claimed shouted told dijo llamó disait "
    "traité sagte nannte schrieb",
}

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+(?:'\p{L}+)?"
_WORD_RE = regex.compile(_WORD_PATTERN)
_CLAUSE_RE = regex.compile(r"[^.!?;\n]+")
_CLAUSE_TYPE = pa.list_(
    pa.struct({"start": pa.int32(), "end": pa.int32(), "weight": pa.float64()})
)


@dataclass(frozen=True)
class ToxicityModel:
    """Learned `insults` with their strengths, and the logistic regression `weights`.

    The weights apply to the intercept, the log total clause weight and the log text length.
    """

    insults: Mapping[str, float] = field(default_factory=dict)
    weights: tuple[float, float, float] = (-3.0, 4.0, 0.0)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED
) -> ToxicityModel:
    """Fit a model on the `docs` whose `doc_id` has a `toxic` label of 0 or 1 in `labels`.

    At most `max_labelled` IDs are sampled by hash. An ID with conflicting labels counts as toxic,
    and null labels are ignored. With no labels, the model uses the seed words and default weights.
    """
    valid = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
    valid = valid.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    sample = materialize(
        valid.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled), "labels"
    )
    examples = docs.select("doc_id", "text").join(
        broadcast_if_small(sample, max_labelled), "doc_id"
    )
    examples = materialize(examples, "labelled_texts")
    model = ToxicityModel(_learn_insults(examples))
    return replace(model, weights=_calibrate(examples, model))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, a `score` from 0 to 1, and the matched `clauses` for each row of `docs`.

    Each clause has `start` and `end` offsets in code points and a `weight`. The score is computed
    per document. A null or empty text has no clauses and scores like a short non-toxic text.

    Every row is scored, including duplicates and rows with a null ID. Other columns are ignored,
    and empty input produces no rows.
    """
    logit = sum(
        weight * feature for weight, feature in zip(model.weights, _feature_columns())
    )
    score = (1 / (1 + F.exp(-logit))).alias("score")
    return _with_clauses(docs.select("doc_id", "text"), model).select(
        "doc_id", score, "clauses"
    )


class ClauseMatcher(dict):
    """Matches the grammar against texts. The dict caches each word's class and strength."""

    def __init__(self, insults: Mapping[str, float]):
        self.grammar = build_attack_grammar()
        self.entries = {
            entry: (WordClass.INSULT, strength) for entry, strength in insults.items()
        }
        for word_class, words in SEED_WORDS.items():
            self.entries |= dict.fromkeys(words.split(), (word_class, 1.0))
        self.harmless = WordClass.OTHER, 0.0
        self.openers = {
            entry
            for entry in self.entries.values()
            if entry[0] in (WordClass.INSULT, WordClass.VIOLENCE)
        }

    def __missing__(self, word: str) -> tuple[WordClass, float]:
        if len(self) >= MAX_CACHED_WORDS:
            self.clear()
        stems = [
            f"{word[:length]}*"
            for length in reversed(STEM_LENGTHS)
            if length < len(word)
        ]
        self[word] = next(
            filter(None, map(self.entries.get, [word, *stems])), self.harmless
        )
        return self[word]

    def clauses(self, text: str) -> Iterator[tuple[int, int, float]]:
        """Yield the start, end and weight of each clause that the grammar matches."""
        for clause in _CLAUSE_RE.finditer(text.replace("’", "'")):
            classes = list(map(self.__getitem__, _WORD_RE.findall(clause[0].lower())))
            if not self.openers.isdisjoint(classes) and (
                weight := self.grammar.score(classes)
            ):
                yield *clause.span(), weight


def _with_clauses(df: DataFrame, model: ToxicityModel) -> DataFrame:
    add_package_to_worker_path(df.sparkSession)
    matcher = df.sparkSession.sparkContext.broadcast(ClauseMatcher(model.insults))

    @F.arrow_udf(from_arrow_type(_CLAUSE_TYPE))
    def match_clauses(texts: pa.Array) -> pa.Array:
        return pa.array(
            [list(matcher.value.clauses(text.as_py())) for text in texts], _CLAUSE_TYPE
        )

    return df.withColumn("clauses", match_clauses(sanitized_text()))


def _feature_columns() -> list[Column]:
    total_weight = F.aggregate(
        "clauses.weight", F.lit(0.0), lambda acc, weight: acc + weight
    )
    return [
        F.lit(1.0),
        F.log1p(total_weight),
        F.log1p(F.length(sanitized_text()) / 1000),
    ]


def _calibrate(examples: DataFrame, model: ToxicityModel) -> tuple[float, ...]:
    """Fit the logistic weights on a feature histogram. Log scaling keeps the bin count small."""
    bins = [F.round(feature, 1) for feature in _feature_columns()]
    histogram = (
        _with_clauses(examples, model).groupBy(*bins).agg(F.avg("toxic"), F.count("*"))
    )
    table = np.array(sorted(histogram.collect()), float).reshape(-1, len(bins) + 2)
    prior = np.array(model.weights)
    return tuple(
        fit_logistic(table[:, :-2], table[:, -2], table[:, -1], prior, 1.0).tolist()
    )


def _explode_distinct_words() -> Column:
    """Explode the text into a `word` column with one row per distinct word."""
    words = F.regexp_extract_all(F.lower(sanitized_text()), F.lit(_WORD_PATTERN), 0)
    return F.explode(F.array_distinct(words)).alias("word")


def _explode_lexicon_entries() -> Column:
    """Explode `word` into the lexicon entries that would match it: its stems and itself."""
    lengths = F.filter(F.lit(list(STEM_LENGTHS)), lambda size: size < F.length("word"))
    stems = F.transform(
        lengths, lambda size: F.concat(F.substring("word", 1, size), F.lit("*"))
    )
    return F.explode(F.array_append(stems, F.col("word")))


def _find_toxic_entries(words: DataFrame, prior: float) -> DataFrame:
    """Filter `words` to those whose `entry` occurs mostly in toxic texts.

    Adds the entry's smoothed toxic rate as `strength`, and its log-likelihood ratio against the
    base rate `prior` as `significance`.
    """
    toxic, total = F.sum("toxic"), F.sum("uses")
    rate = (toxic + prior) / (total + 1)
    significance = toxic * F.log(rate / prior) + (total - toxic) * F.log(
        (1 - rate) / (1 - prior)
    )
    is_predictive = (toxic >= MIN_VOTES) & (
        toxic / total >= max(MIN_PRECISION, (1 + prior) / 2)
    )
    entries = words.groupBy("entry").agg(
        rate.alias("strength"),
        significance.alias("significance"),
        is_predictive.alias("marks"),
    )
    return words.join(
        materialize_for_join(entries.where("marks").drop("marks"), "entries"), "entry"
    )


def _find_candidate_insults(examples: DataFrame) -> DataFrame:
    """Return each `word` that matches a toxic entry, with its most significant such `entry`.

    Entries are then rescored using only the words assigned to them. This stops a short stem from
    qualifying because of one insult and then flagging non-toxic words with the same prefix.
    """
    prior = examples.agg(
        (F.count_if(F.col("toxic") == 1) + 1) / (F.count("*") + 2)
    ).first()[0]
    vocabulary = materialize(
        examples.select("toxic", _explode_distinct_words())
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("uses")),
        "labelled_words",
    )
    # Break significance ties in favour of the longest entry to minimize false positives.
    best_entry = F.max(F.struct("significance", F.length("entry"), "entry"))["entry"]
    matched = _find_toxic_entries(
        vocabulary.withColumn("entry", _explode_lexicon_entries()), prior
    )
    assigned = matched.groupBy(*vocabulary.columns).agg(best_entry.alias("entry"))
    return _find_toxic_entries(materialize(assigned, "won_words"), prior).drop(
        "toxic", "uses"
    )


def _learn_insults(examples: DataFrame) -> dict[str, float]:
    """Return the words and stems that predict toxicity, mapped to their strengths.

    Many rare words occur only in toxic texts by chance. To filter them out, each distinct toxic
    text votes for its most significant entries, and entries with fewer than `MIN_VOTES` votes are
    dropped. This leaves no more entries than there are labelled texts.
    """
    candidates = (
        examples.where(F.col("toxic") == 1)
        .select(text_digest(), "text")
        .select("text_key", _explode_distinct_words())
        .join(
            materialize_for_join(_find_candidate_insults(examples), "suspect_words"),
            "word",
        )
        .drop("word")
        .distinct()
    )
    sort_keys = [F.desc("significance"), "entry"]
    selected = (
        top_k_per_group(candidates, ["text_key"], sort_keys, VOTES_PER_TEXT)
        .groupBy("entry", "strength")
        .agg(F.count_distinct("text_key").alias("votes"))
        .where(F.col("votes") >= MIN_VOTES)
    )
    return {row.entry: row.strength for row in selected.collect()}
