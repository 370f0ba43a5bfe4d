"""Four tokenizers that split a text column into an array of words. Null input returns null.

Their outputs differ by design. For "NIÑO cantó x2":

    folded          niño canto
    letters_cased   niño cant x
    letters         niño cant x
    alnum           ni o cant x2

No Unicode normalization is applied, so all four treat a combining mark as a word separator.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accent folding maps each accented vowel to its unaccented equivalent.
ACCENTED_VOWELS = "áéíóúü"
PLAIN_VOWELS = "aeiouu"

# The only characters besides A-Z and Ñ whose lowercase form contains a-z or ñ.
LOOKALIKE_CAPITALS = "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}\N{KELVIN SIGN}"

# Java regex lookbehind only works on full code points if the pattern contains a non-BMP character.
# The bold capital already matches as a letter; it is listed explicitly to trigger that behaviour.
_WORD_CHARACTER = "[\\p{L}\\p{N}_\N{MATHEMATICAL BOLD CAPITAL A}]"
_WHOLE_WORD = f"(?<!{_WORD_CHARACTER})[a-zñ]++(?!{_WORD_CHARACTER})"


def _matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def folded_words(text: Column | str) -> Column:
    """Lowercase, fold accents, and extract whole words consisting only of a-z and ñ."""
    is_ascii = F.octet_length(text) == F.length(text)
    folded = F.translate(F.lower(text), ACCENTED_VOWELS, PLAIN_VOWELS)
    return _matches(F.when(is_ascii, F.lower(text)).otherwise(folded), _WHOLE_WORD)


def letter_runs(text: Column | str) -> Column:
    """Lowercase the text and extract sequences of a-z and ñ."""
    return _matches(F.lower(text), "[a-zñ]+")


def cased_letter_runs(text: Column | str) -> Column:
    """Extract sequences of a-z, A-Z, ñ and Ñ from the original text and lowercase them."""
    for capital in LOOKALIKE_CAPITALS:
        text = F.replace(text, F.lit(capital), F.lit(" "))
    return letter_runs(text)


def alphanumeric_runs(text: Column | str) -> Column:
    """Lowercase the text and extract sequences of a-z and 0-9."""
    return _matches(F.lower(text), "[a-z0-9]+")


TOKENIZERS: dict[str, Callable[[Column | str], Column]] = {
    "folded": folded_words,
    "letters_cased": cased_letter_runs,
    "letters": letter_runs,
    "alnum": alphanumeric_runs,
}


def tokenize(text: Column | str, tokenizer: str = "folded") -> Column:
    """Split `text` into an ordered array of words using the named tokenizer."""
    if tokenizer not in TOKENIZERS:
        raise ValueError(
            f"unknown tokenizer {tokenizer!r}; choose from {', '.join(TOKENIZERS)}"
        )
    return TOKENIZERS[tokenizer](text)


def explode_words(text: Column | str, tokenizer: str = "folded") -> Column:
    """Explode `text` into one row per word occurrence, in a column named `word`."""
    return F.explode(tokenize(text, tokenizer)).alias("word")
