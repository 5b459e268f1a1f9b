"""Detect PII and secrets with regular expressions.

A mention consists of a `body` to replace, between a non-identifying prefix (`lead`) and suffix (`tail`), such as
"password=", a country code or a gendered surname ending. Person names are detected by a title or a known given name
followed by a capitalised word. Every occurrence of each word of that name in the document then counts as a mention.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    concat,
    concat_ws,
    flatten,
    lit,
    regexp_extract,
    regexp_extract_all,
    reverse,
    sort_array,
    split,
    struct,
    transform,
    when,
)

# Common given names, by script and gender.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """Alice Ana Anna Barbara Camille Carmen Charlotte Claire Elena Elizabeth Emily Emma Fatima
        Hannah Isabel Jane Jennifer Julia Katharina Laura Linda Lucía Maria Marie Mary Olivia Priya Sarah Sophie
        Susan""".split(),
    (
        "latin",
        "male",
    ): """Ahmed Andreas Antonio Bob Carlos Charles Daniel David François George Hans Jacques James
        Javier John José Joseph Juan Klaus Louis Luis Michael Miguel Paul Peter Pierre Richard Robert Thomas
        William""".split(),
    (
        "cyrillic",
        "female",
    ): "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    ("greek", "female"): "Αικατερίνη Βασιλική Δήμητρα Ελένη Μαρία Σοφία".split(),
    (
        "greek",
        "male",
    ): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Χρήστος".split(),
}
ALL_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names]
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Mlle Señor Señora Sr Sra г-н г-жа".split()
# Gendered endings of Russian and Greek surnames.
SURNAME_ENDINGS = "ов ова ев ева ин ина ский ская ος ου ης".split()


class EntityPattern(NamedTuple):
    """Regular expressions for a mention's prefix, body and suffix."""

    lead: str
    body: str
    tail: str = ""


_SECRET_CHAR = r"""[^\s"',;]"""
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
# Order matters: the first matching pattern determines a mention's kind.
ENTITY_PATTERNS = {
    "secret": EntityPattern(
        r"""(?i:password|passwd|pwd|secret|token|api[_-]?key)["']? ?[=:] ?["']?""",
        rf"(?={_SECRET_CHAR}*?[\p{{L}}\p{{N}}]){_SECRET_CHAR}{{6,}}(?<!\.)",
    ),
    "email": EntityPattern(
        "",
        r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@[\p{L}\p{N}.-]{1,253}",
        r"\.\p{L}{2,24}",
    ),
    "access_key": EntityPattern(
        r"(?:AKIA|ASIA|AIza|gh[pousr]_|[sp]k_live_|xox[abp]-)", r"[A-Za-z0-9_-]{16,}+"
    ),
    "iban": EntityPattern(r"[A-Z]{2}", r"\d\d(?: ?[A-Z0-9]{4}){3,7}(?: ?\d{1,3})?"),
    "card": EntityPattern(
        "", r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})"
    ),
    "national_id": EntityPattern("", r"\d{3}-\d\d-\d{4}"),
    "ip_address": EntityPattern(
        r"(?<!\d\.)", rf"{_OCTET}(?:\.{_OCTET}){{3}}", r"(?!\.\d)"
    ),
    "phone": EntityPattern(
        r"(?:\+\d{1,3}[ .-]|\+(?:[17]|\d\d)|1-)?",
        r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|0\d(?:[ .]\d\d){4}"
        r"|(?<=\+\d{1,3}[ .-]?)\(?\d(?:[ .()-]{0,2}\d){6,11}",
    ),
}
_SURNAME_PATTERN = EntityPattern("", r".{2,}?", f"(?:{'|'.join(SURNAME_ENDINGS)})?")

_START = r"(?<![\p{L}\p{N}])"
_END = r"(?![\p{L}\p{N}])"
_STRUCTURED_PATTERN = "|".join(
    f"{pattern.lead}(?:{pattern.body}){pattern.tail}"
    for pattern in ENTITY_PATTERNS.values()
)
_NAME_WORD_PATTERN = (
    rf"(?:\p{{Lu}}['’])?\p{{Lu}}\p{{Ll}}{{1,30}}+(?:-?\p{{Lu}}\p{{Ll}}{{1,30}}+)?{_END}"
)
_TITLE_PATTERN = rf"(?:(?:{'|'.join(TITLES)})\.? ){{1,3}}+"
_GIVEN_NAME_LOOKAHEAD = rf"(?=\p{{Lu}}\p{{Ll}}{{1,30}}+ {_NAME_WORD_PATTERN})(?=(?:{'|'.join(ALL_GIVEN_NAMES)}) )"
_FULL_NAME_PATTERN = rf"(?=[\p{{Lu}}г]){_START}(?:{_TITLE_PATTERN}|{_GIVEN_NAME_LOOKAHEAD})({_NAME_WORD_PATTERN}(?: {_NAME_WORD_PATTERN}){{0,2}})"


def build_mention_pattern(text: Column) -> Column:
    """Build a per-document regex matching structured entities and each word of the person names found in the text."""
    names = regexp_extract_all(text, lit(_FULL_NAME_PATTERN), 1)
    name_words = sort_array(
        array_distinct(flatten(transform(names, lambda name: split(name, " ")))),
        asc=False,
    )
    return concat(
        concat_ws("|", lit(f"{_START}(?:{_STRUCTURED_PATTERN}"), name_words),
        lit(f"){_END}"),
    )


def parse_mention(mention: Column) -> Column:
    """Parse a mention into a (`kind`, `lead`, `body`, `tail`) struct. `kind` is null if a card fails the Luhn check."""

    def parse_as(kind: str, pattern: EntityPattern) -> Column:
        regex = rf"(?s)\A({pattern.lead})({pattern.body})({pattern.tail})\z"
        parts = (
            regexp_extract(mention, regex, group).alias(name)
            for group, name in enumerate(EntityPattern._fields, 1)
        )
        is_valid = luhn_sum(mention) % 10 == 0 if kind == "card" else lit(True)
        return when(
            mention.rlike(regex), struct(when(is_valid, kind).alias("kind"), *parts)
        )

    given_name = when(
        mention.isin(ALL_GIVEN_NAMES), parse_as("given_name", EntityPattern("", ".+"))
    )
    return coalesce(
        *(parse_as(kind, pattern) for kind, pattern in ENTITY_PATTERNS.items()),
        given_name,
        parse_as("surname", _SURNAME_PATTERN),
    )


def luhn_sum(number: Column) -> Column:
    """Compute the Luhn sum of the digits, which is a multiple of ten for a valid card number."""
    digits = regexp_extract_all(reverse(number), lit(r"\d"), 0).cast("array<int>")
    weighted = transform(digits, lambda digit, i: digit * (1 + i % 2))
    return aggregate(
        weighted, lit(0), lambda acc, x: acc + when(x > 9, x - 9).otherwise(x)
    )
