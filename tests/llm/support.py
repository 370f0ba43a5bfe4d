"""Shared test helpers for the training-data operators."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quillmeter.llm.tokenizing import resolve_tokenizer_path

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"

# Column names the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    "row member words word text_key fingerprint first matches spans cuts tail salt figures kept "
    "score bucket ids n_tokens block count hash label size toxic clauses found payload digest a.b"
).split()

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiou"]


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame with `doc_id`, `text`, any `extra_schema` and the conflicting columns."""
    docs = spark.createDataFrame(list(rows), f"doc_id long, text string{extra_schema}")
    return with_conflicting_columns(docs)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each name in `CONFLICTING_COLUMN_NAMES`."""
    return df.select(
        "*", *[F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def generate_text(num_words: int, seed: int, vocabulary: int = 3_000) -> str:
    """Generate synthetic sentences from a fixed vocabulary."""
    rng = random.Random(seed)
    syllable_pairs = [
        divmod(rng.randrange(vocabulary), len(_SYLLABLES)) for _ in range(num_words)
    ]
    suffixes = rng.choices(["", ",", ".", ".\n"], [20, 2, 2, 1], k=num_words)
    return " ".join(
        _SYLLABLES[a] + _SYLLABLES[b] + suffix
        for (a, b), suffix in zip(syllable_pairs, suffixes)
    )


def reference_token_ids(
    tokenizer_name: str, texts: Iterable[str | None]
) -> list[list[int]]:
    """Encode each full text directly with the tokenizer and append the EOS token ID (1)."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]


def make_edge_case_rows(first_id: int = 1_000) -> list[tuple]:
    """Build rows covering null, empty and very long text, null IDs, and duplicate IDs and rows."""
    duplicate_row = first_id + 4, generate_text(40, seed=901)
    return [
        (first_id, None),
        (first_id + 1, ""),
        (first_id + 2, " \t\r\n\x0b\x0c"),
        (first_id + 3, "Ünï cödé ΣΑΣ İ 😀 é\x00\x1c 中文"),
        duplicate_row,
        duplicate_row,
        (first_id + 4, generate_text(30, seed=902)),
        (None, generate_text(30, seed=903)),
        (None, None),
        (-first_id, generate_text(60_000, seed=904)),
    ]
