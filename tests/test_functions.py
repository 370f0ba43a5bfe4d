"""Tests for column expressions against hand-computed values and pure Python references."""

import random
import re
from decimal import ROUND_HALF_UP, Decimal
from itertools import groupby
from unicodedata import category

import pytest
from pyspark.sql import functions as F

from quillmeter.functions import amounts, paths, times
from quillmeter.functions.words import TOKENIZERS, tokenize
from quillmeter.operators.counts import tokenize_lines
from quillmeter.session import tuned


def evaluate(spark, data_type, values, expression):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(expression).collect()]


# Maps each input line to the output of the folded, letters_cased, letters and alnum tokenizers.
EXPECTED_TOKENS = {
    "¡El NIÑO cantó!": (
        "el niño canto",
        "el niño cant",
        "el niño cant",
        "el ni o cant",
    ),
    "pingüino": ("pinguino", "ping ino", "ping ino", "ping ino"),
    "abc123 foo_bar 42": ("", "abc foo bar", "abc foo bar", "abc123 foo bar 42"),
    "don't re-use": ("don t re use",) * 4,
    "garçon très": ("", "gar on tr s", "gar on tr s", "gar on tr s"),
    "cafe\u0301s": ("cafe s",) * 4,
    "\u212aelvin": ("kelvin", "elvin", "kelvin", "kelvin"),
    "\u0130stanbul": ("i stanbul", "stanbul", "i stanbul", "i stanbul"),
    "x² y": ("y", "x y", "x y", "x y"),
    "\U00020000abc \U0001f600ok": ("ok", "abc ok", "abc ok", "abc ok"),
    "...": ("",) * 4,
    None: ("",) * 4,
}


def test_tokenizers_differ_as_documented(spark):
    lines_df = spark.createDataFrame(
        [(line,) for line in EXPECTED_TOKENS], "line string"
    )
    assert tokenize_lines(lines_df).collect() == list(EXPECTED_TOKENS.values())


def test_tokenizers_match_python_reference_on_random_text(spark):
    def tokenize_folded(text):
        normalized = text.lower().translate(str.maketrans("áéíóúü", "aeiouu"))
        groups = groupby(
            normalized, lambda char: char == "_" or category(char)[0] in "LN"
        )
        runs = ("".join(run) for _, run in groups)
        return [run for run in runs if re.fullmatch("[a-zñ]+", run)]

    reference_tokenizers = {
        "folded": tokenize_folded,
        "letters_cased": lambda text: [
            run.lower() for run in re.findall("[a-zA-ZñÑ]+", text)
        ],
        "letters": lambda text: re.findall("[a-zñ]+", text.lower()),
        "alnum": lambda text: re.findall("[a-z0-9]+", text.lower()),
    }
    rng = random.Random(1)
    alphabet = "abcXYZñÑ   áÉüÜçßẞΣж中7²٣Ⅷ_-'\t"
    alphabet += "\u00a0\u0301\u0130\u0131\u212a\u212b\U0001d400\U0001f600"
    texts = ["".join(rng.choices(alphabet, k=25)) for _ in range(2_000)]
    for name in TOKENIZERS:
        actual = evaluate(spark, "string", texts, tokenize("value", name))
        assert actual == [reference_tokenizers[name](text) for text in texts]


def test_unknown_tokenizer_raises_value_error(spark):
    with pytest.raises(ValueError, match="choose from folded"):
        tokenize("line", "stems")


def test_extracts_document_name_and_top_level_folder_from_path(spark):
    values = ["a/b/C d.txt", "top.txt", None]
    names = evaluate(spark, "string", values, paths.document_name("value"))
    assert names == ["C d.txt", "top.txt", paths.UNKNOWN_DOCUMENT]
    assert evaluate(spark, "string", values, paths.top_level_folder("value")) == [
        "a",
        None,
        None,
    ]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
@pytest.mark.parametrize("ansi", [True, False])
def test_epoch_parsing_is_independent_of_time_zone_and_ansi_mode(spark, zone, ansi):
    cases = {
        "1772937000900000": "2026-03-08 02:30:00",
        "978307199000000": "2280-01-05 23:59:50",
        " +60 ": "1970-01-01 00:01:00",
        "-1": "1969-12-31 23:59:59",
        **dict.fromkeys(["", "N/A", "2026-03-08 02:30:00", "\t60", "6.0", "6e1", None]),
    }
    with tuned(
        spark, {"spark.sql.session.timeZone": zone, "spark.sql.ansi.enabled": ansi}
    ):
        timestamp_col = times.format_timestamp(times.parse_epoch_prefix(F.col("value")))
        assert evaluate(spark, "string", cases, timestamp_col) == list(cases.values())


@pytest.mark.parametrize(
    "time",
    [
        "TIMESTAMP_NTZ '2026-03-08 02:30:00.9'",
        "TIMESTAMP '2026-03-08 02:30:00.9Z'",
        "1772937000900L",
        "'1772937000'",
    ],
)
def test_all_timestamp_types_convert_to_same_epoch_seconds(spark, time):
    df = spark.sql(f"SELECT {time} AS time")
    epoch_seconds = times.to_epoch_seconds(F.col("time"), df.schema[0].dataType)
    fields = (
        times.hour_of_day(epoch_seconds),
        times.iso_weekday(epoch_seconds),
        *times.year_and_month(epoch_seconds),
    )
    assert df.select(epoch_seconds, *fields).first() == (
        1_772_937_000,
        2,
        7,
        "2026",
        "03",
    )


def test_sum_and_mean_avoid_floating_point_error(spark):
    values = [0.1] * 10 + [1e9 + 0.01, -1e9, -0.07]
    assert evaluate(spark, "double", values, amounts.exact_sum("value")) == [
        Decimal("0.94")
    ]
    assert evaluate(spark, "double", [1.0, 1.01], amounts.rounded_mean("value")) == [
        1.01
    ]
    assert evaluate(spark, "double", [None], amounts.rounded_mean("value")) == [None]


def test_ratios_round_half_up_without_double_rounding(spark):
    rng = random.Random(2)
    cases = [
        (rng.randint(-5_000, 5_000), rng.choice([8, 40, 200, 7])) for _ in range(500)
    ]
    cases.append((5 * 10**12 - 1, 10**15))
    df = spark.createDataFrame(cases, "a long, b long")
    ratios = df.select(amounts.rounded_ratio(F.col("a"), F.col("b"))).collect()
    cent = Decimal("0.01")
    assert ratios == [
        (float((Decimal(a) / b).quantize(cent, ROUND_HALF_UP)),) for a, b in cases
    ]


def test_neither_null_nor_nan_is_positive(spark):
    values = [0.01, 0.0, -1.0, float("nan"), None]
    results = evaluate(spark, "double", values, amounts.is_positive("value"))
    assert [*map(bool, results)] == [True, False, False, False, False]
