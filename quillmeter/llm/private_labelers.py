"""PII entity types and the labeling functions that vote on candidate spans.

A labeler returns 1 for PII, -1 for non-PII, or 0 to abstain. All patterns run in linear time:
they use possessive quantifiers and only start matching at the beginning of a character run.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from quillmeter.llm.columns import let


class Span(NamedTuple):
    """A candidate's matched text, preceding context and following character."""

    value: Column
    before: Column
    after: Column


@dataclass(frozen=True)
class EntityType:
    """A PII entity type, with its candidate pattern and labeling rules.

    `check` validates a candidate's format and may return null. If `decisive` is set, that check
    alone accepts or rejects the candidate. `known` and `harmless` are positive and negative
    gazetteers, given as regexes matched against the candidate. `cues` are context keywords that
    indicate PII when they precede a candidate.
    """

    name: str
    pattern: str
    check: Callable[[Column], Column]
    cues: str
    known: str | None = None
    harmless: str | None = None
    decisive: bool = False


def _build_alternation(words: str) -> str:
    return f"(?iu:{'|'.join(words.split())})"


# Common names in English, Spanish, French and German.
_GIVEN_NAME_PATTERN = _build_alternation(
    "alice ana andreas anna anne antonio barbara carlos carmen catherine charles claire daniel "
    "david elena elizabeth emily emma francisco françois hans isabel jacques james jane javier "
    "jean jennifer jessica john jose josé joseph juan julia jürgen karen klaus laura linda lucía "
    "luis manuel maria maría marie mary michael michel monika nathalie nicolas olivia patricia "
    "paul pedro peter petra philippe pierre richard robert sabine sarah sophie stefan susan "
    "thomas ursula william wolfgang"
)
_FAMILY_NAME_PATTERN = _build_alternation(
    "anderson bauer becker bernard brown davis doe dubois dupont durand fernández fischer garcia "
    "garcía gómez gonzalez gonzález hernández hoffmann jackson johnson jones laurent lee lefebvre "
    "leroy lopez lópez martin martinez martínez meyer miller moore moreau müller pérez rodriguez "
    "rodríguez sánchez schmidt schneider schulz smith taylor thompson wagner weber williams wilson"
)
_STREET_PATTERN = _build_alternation(
    "avenue ave boulevard blvd drive lane road rd street"
)
_TITLES = (
    "mr mrs ms miss dr prof dear name herr frau monsieur madame mme señor señora sr sra"
)

# Keywords indicating that the following number or code identifies a thing rather than a person.
_NON_PII_CUES = (
    "build checksum commit invoice isbn model order release section serial sku version"
)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."), lambda octet: octet.try_cast("double") <= 255
    )


def _is_card_number(value: Column) -> Column:
    """Check that the value has 16 to 19 digits and a valid Luhn checksum."""

    def luhn_addend(digit: Column, index: Column) -> Column:
        product = (F.ascii(digit) - ord("0")) * (1 + index % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    def is_valid(digits: Column) -> Column:
        addends = F.transform(F.split(F.reverse(digits), ""), luhn_addend)
        total = F.aggregate(addends, F.lit(0), lambda acc, x: acc + x)
        return F.length(digits).between(16, 19) & (total % 10 == 0)

    return let(_extract_digits(value), is_valid)


def _is_iban(value: Column) -> Column:
    """Validate the IBAN checksum: with the first four characters moved to the end, mod 97 is 1."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(....)(.*)", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _is_name(value: Column) -> Column:
    """Return false for a repeated word, else null, as any other capitalised pair may be a name."""
    return F.when(value.rlike(r"^(\S+) \1$"), False)


_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_CAPITALISED_WORD_PATTERN = r"[A-ZÀ-Þ]\p{Ll}++"

ENTITY_TYPES = (
    EntityType(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
        cues="email mail mailto contact write courriel correo",
        known=rf"\.{_build_alternation('com net org edu gov de fr es uk')}$",
        harmless=f"^{_build_alternation('admin info no-reply noreply postmaster sales support webmaster')}@",
        decisive=True,
    ),
    EntityType(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_ip,
        cues="ip address host client server login",
        harmless=r"^(?:0|127|255)\.",
        decisive=True,
    ),
    EntityType(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        _is_card_number,
        cues="card visa mastercard credit debit carte karte tarjeta",
        known="^(?:4|5[1-5]|2[2-7]|35|6[025]).{14}",
        decisive=True,
    ),
    EntityType(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(8, 15),
        cues="call phone tel mobile fax telefon téléphone teléfono",
        known=r"^\+(?:1|3[1-49]|4[1349]|5[2457]|61|8[16]|91)",
        decisive=True,
    ),
    EntityType(
        "telephone",
        r"[(0-9](?<![0-9+-].)(?<![0-9] .)(?:(?<=\()[0-9]{3}\) ?|[0-9]{2}[.-])[0-9]{3}[.-][0-9]{4}",
        lambda value: _extract_digits(value).rlike("^[2-9][0-9]{9}$"),
        cues="call phone tel mobile fax",
        harmless=r"^\(?8(?:00|55|66|77|88)",
    ),
    EntityType(
        "ssn",
        r"[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}",
        lambda value: ~value.rlike("^(?:000|666|9)|-00-|0000$"),
        cues="ssn social security taxpayer",
    ),
    EntityType(
        "iban",
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[A-Z0-9]{1,3}\b)?",
        _is_iban,
        cues="iban account konto compte cuenta",
    ),
    EntityType(
        "birthdate",
        r"[0-9](?<![0-9./-].)(?:[0-9]{3}-[0-9]{2}-[0-9]{2}|[0-9]?[./][0-9]{1,2}[./][0-9]{4})",
        lambda value: F.when(~value.rlike("(?:19|20)[0-9]{2}"), False),
        cues="born birth birthday dob geboren naissance nacido nacida nacimiento",
    ),
    EntityType(
        "address",
        rf"[0-9](?<![0-9].)[0-9]{{0,4}}+(?: {_CAPITALISED_WORD_PATTERN}){{1,3}} {_STREET_PATTERN}\b",
        lambda value: F.lit(True),
        cues="address lives living ship deliver",
    ),
    EntityType(
        "secret",
        r"(?<![\w-])(?=[\w-]{16})[A-Za-z_-]*+(?:[0-9]|(?<=AKIA[A-Z]{16}))[\w-]*+",
        lambda value: F.when(~value.rlike("[A-Za-z]"), False),
        cues="token secret password passwd pwd key apikey bearer passwort contraseña",
        known="^(?:AKIA|ASIA|AIza|ghp_|gho_|glpat-|sk-|sk_live_|xox[bp]-)",
    ),
    EntityType(
        "name",
        # Don't pair a title or sentence-initial word with the given name of a following full name.
        rf"[A-ZÀ-Þ](?<!\p{{L}}.)\p{{Ll}}++(?= [A-ZÀ-Þ])(?<!\b{_build_alternation(_TITLES)})"
        rf"(?:(?<=\b{_GIVEN_NAME_PATTERN}) {_GIVEN_NAME_PATTERN}|(?! {_GIVEN_NAME_PATTERN} [A-ZÀ-Þ])) {_CAPITALISED_WORD_PATTERN}",
        _is_name,
        cues=_TITLES,
        known=f"^{_GIVEN_NAME_PATTERN} {_FAMILY_NAME_PATTERN}$",
        harmless=rf"^(?!{_GIVEN_NAME_PATTERN} )\S++ (?!{_FAMILY_NAME_PATTERN}$)",
    ),
)


def _vote(is_for: Column | bool = False, is_against: Column | bool = False) -> Column:
    return F.when(F.lit(is_against), -1).when(F.lit(is_for), 1).otherwise(0)


def _follows_cue(span: Span, cues: str) -> Column:
    """Check whether one of `cues` precedes the span, allowing up to two filler words in between."""
    filler = _build_alternation("is at on no number me us was ist am est le es el")
    return span.before.rlike(
        rf"(?<!\p{{L}}){_build_alternation(cues)}(?:\P{{L}}+{filler}){{0,2}}\P{{L}}*$"
    )


def _label_by_format(kind: EntityType, span: Span) -> Column:
    return F.coalesce(kind.check(span.value).cast("int") * 2 - 1, F.lit(0))


def _label_by_boundary(kind: EntityType, span: Span) -> Column:
    """Vote against candidates embedded in a longer word or number."""
    is_embedded = span.before.rlike(r"[\p{L}\p{N}]\z") | span.after.rlike(
        r"[\p{L}\p{N}]"
    )
    return _vote(is_against=is_embedded)


def _label_by_gazetteer(kind: EntityType, span: Span) -> Column:
    """Vote by gazetteer match. Gazetteers are incomplete, so a cue suppresses a negative vote."""
    is_known, is_harmless = (
        span.value.rlike(pattern) if pattern else F.lit(False)
        for pattern in (kind.known, kind.harmless)
    )
    return _vote(is_known, is_harmless & ~_follows_cue(span, kind.cues))


def _label_by_context(kind: EntityType, span: Span) -> Column:
    return _vote(_follows_cue(span, kind.cues), _follows_cue(span, _NON_PII_CUES))


LABELERS: dict[str, Callable[[EntityType, Span], Column]] = {
    "format": _label_by_format,
    "boundary": _label_by_boundary,
    "gazetteer": _label_by_gazetteer,
    "context": _label_by_context,
}
