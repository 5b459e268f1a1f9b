"""Pseudonymize personal data (PII) with realistic surrogates, using only built-in Spark SQL functions.

Surrogates are derived from a secret key and the entity, so all mentions of an entity get the same surrogate across the
corpus, regardless of punctuation. A given name maps to another of the same gender and script. For other entities, each
character is replaced by one of the same class and script, and card and account numbers get valid check digits. A
surrogate that collides with a real entity in the corpus or with another entity's surrogate is regenerated.
"""

from __future__ import annotations

import hashlib
import hmac
import json
import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    count,
    explode,
    from_json,
    inline,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    lower,
    lpad,
    overlay,
    pmod,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    repeat,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    try_element_at,
    unhex,
    upper,
    when,
    zip_with,
)

from tillhouse.llm.columns import (
    ROW_KEY,
    bind,
    doc_id,
    row_key,
    text_or_empty,
    join_sparse_results,
)
from tillhouse.llm.entities import (
    ALL_GIVEN_NAMES,
    GIVEN_NAMES,
    luhn_sum,
    build_mention_pattern,
    parse_mention,
)
from tillhouse.llm.runtime import materialize
from tillhouse.operators.joins import lookup_join

# After this many attempts the format is considered exhausted, and each retry adds one character.
FORMAT_PRESERVING_ATTEMPTS = 6
MAX_ATTEMPTS = 64
_NUMERIC_KINDS = ("card", "national_id", "phone")
# Sets of interchangeable characters. Any other letter is replaced by a common letter from the same script.
_VOWELS = ("aeiou", "áàâäéèêíïóôöúü", "аеиоуыя", "αεηιουω", "άέήίόύώ")
_CONSONANTS = ("bcdfghjklmnpqrstvwxyz",)
_ALPHABETS = (
    string.digits,
    *_VOWELS,
    *_CONSONANTS,
    *map(str.upper, _VOWELS + _CONSONANTS),
)
_SCRIPT_LETTERS = {
    "Cyrillic": "бвгдзклмнпрст",
    "Greek": "βγδθκλμνπρτφχ",
    "Arabic": "بتجحدرسعفقكلمن",
    "Hebrew": "בגדהזחטלמנסקרשת",
    "Han": "王李张刘陈杨黄赵周吴明华伟芳",
    "Hiragana": "あかさたなはまやらわ",
    "Katakana": "アカサタナハマヤラワ",
    "Hangul": "김이박최정강조윤장임",
    "Devanagari": "कगचजतदनपबमरलवस",
    "Letter": "bcdfghjklmnpqrstvwxz",
}
_ENTITY_KEY = ["kind", "value"]


def replace_entities(docs: DataFrame, key: bytes) -> DataFrame:
    """Return `doc_id`, the pseudonymized `text`, `n_entities` (mentions replaced) and their sorted `kinds` per row.

    Distinct entities never share a surrogate. Text without entities, including null or empty text, is unchanged. Null
    and duplicate ids pass through. Long texts are searched in full, other columns are ignored, and empty input returns
    no rows. Query plans expose `key` and intermediate tables contain the original values, so restrict access to both.
    """
    texts = docs.select(*row_key(), text_or_empty())
    matches = regexp_extract_all("text", build_mention_pattern(col("text")), 0)
    mentions = texts.select(*ROW_KEY, posexplode(matches).alias("number", "mention"))
    mentions = mentions.select(
        *ROW_KEY, "number", inline(transform(array("mention"), parse_mention))
    )
    mentions = materialize(
        mentions.distinct().withColumn("value", _canonicalize(col("kind"), col("body")))
    )

    valid_mentions = mentions.filter(isnotnull("kind"))
    false_positives = mentions.filter(isnull("kind"))
    surrogates = assign_surrogates(
        valid_mentions.groupBy(*_ENTITY_KEY).agg(count("*").alias("uses")), key
    )
    replaced = lookup_join(
        valid_mentions, surrogates, _ENTITY_KEY, weight="uses"
    ).withColumn("text", _format_surrogate())
    changes = replaced.unionByName(
        false_positives.withColumn("text", col("body")), allowMissingColumns=True
    )
    changes = changes.select(*ROW_KEY, struct("number", "kind", "text").alias("change"))
    changes = materialize(
        changes.groupBy(*ROW_KEY).agg(
            sort_array(collect_list("change")).alias("changes")
        )
    )

    gaps = split(text_or_empty(), build_mention_pattern(text_or_empty()))
    text = when(col("changes").isNull(), col("text")).otherwise(
        _interleave(gaps, col("changes.text"))
    )
    kinds = coalesce(array_compact("changes.kind"), array())
    return join_sparse_results(
        docs.select(doc_id(), *row_key(), "text"), changes
    ).select(
        "doc_id",
        text.alias("text"),
        size(kinds).cast("long").alias("n_entities"),
        array_sort(array_distinct(kinds)).alias("kinds"),
    )


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Add a `surrogate` column to distinct (`kind`, `value`) rows. On a collision, the smallest value keeps the candidate.

    Raises ValueError if any remain unassigned after `MAX_ATTEMPTS`, which requires over a billion distinct IP addresses.
    """
    entities = materialize(entities)
    is_given_name = col("kind") == "given_name"
    assigned = [
        entities.filter(is_given_name).withColumn(
            "surrogate", _build_name_mapping(key)[col("value")]
        )
    ]
    pending = entities.filter(~is_given_name)
    reserved = entities.select("kind", col("value").alias("surrogate"))
    for attempt in range(MAX_ATTEMPTS):
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, assigned)
        candidates = pending.withColumn(
            "surrogate",
            explode(_generate_candidate(col("kind"), col("value"), key, attempt)),
        )
        available = candidates.filter(~col("surrogate").isin(ALL_GIVEN_NAMES)).join(
            reserved, ["kind", "surrogate"], "left_anti"
        )
        accepted = materialize(
            available.groupBy("kind", "surrogate").agg(F.min("value").alias("value"))
        )
        assigned.append(pending.join(accepted, _ENTITY_KEY))
        pending = materialize(pending.join(accepted, _ENTITY_KEY, "left_anti"))
        reserved = reserved.union(accepted.select("kind", "surrogate"))
    raise ValueError(
        "The corpus has more entities of one kind than there are surrogates."
    )


def _canonicalize(kind: Column, body: Column) -> Column:
    """Normalize a mention to the canonical value shared by all mentions of the entity."""
    stripped = regexp_replace(body, "[^0-9A-Z]", "")
    numeric_cases = when(kind.isin(*_NUMERIC_KINDS), stripped).when(
        kind == "iban", _zero_check_digits(stripped)
    )
    return numeric_cases.when(kind == "email", lower(body)).otherwise(body)


def _format_surrogate() -> Column:
    """Format the surrogate with the original mention's prefix, separators, casing and suffix."""
    kind = col("kind")
    body = col("body")
    surrogate = col("surrogate")
    with_check_digits = when(
        kind == "iban", _with_iban_check(col("lead"), surrogate)
    ).otherwise(surrogate)
    with_separators = _interleave(
        split(body, "[0-9A-Z]"), _split_characters(with_check_digits)
    )

    def match_case(old: Column, new: Column) -> Column:
        return when(old != lower(old), upper(new)).otherwise(new)

    with_casing = array_join(
        zip_with(_split_characters(body), _split_characters(surrogate), match_case), ""
    )
    formatted = (
        when(kind.isin(*_NUMERIC_KINDS, "iban"), with_separators)
        .when(kind == "email", with_casing)
        .otherwise(surrogate)
    )
    return concat("lead", formatted, "tail")


def _build_name_mapping(key: bytes) -> Column:
    """Build a map of given names using a keyed cyclic permutation within each script and gender."""
    mapping = {}
    for names in GIVEN_NAMES.values():
        shuffled = sorted(
            names, key=lambda name: hmac.digest(key, name.encode(), "sha256")
        )
        mapping.update(zip(shuffled, shuffled[1:] + shuffled[:1]))
    return from_json(lit(json.dumps(mapping)), "map<string, string>")


def _generate_candidate(
    kind: Column, value: Column, key: bytes, attempt: int
) -> Column:
    """Return a single-element array with the entity's candidate surrogate for this attempt."""
    pad_char = when(kind == "surname", substring(value, -1, 1)).otherwise("0")
    template = concat(
        value, repeat(pad_char, max(0, attempt + 1 - FORMAT_PRESERVING_ATTEMPTS))
    )
    is_secret = kind.isin("secret", "access_key")

    def apply_format_rules(scrambled: Column) -> Column:
        # Keep the first digit, which identifies the card network or trunk prefix. IBAN check digits depend on the country.
        with_first_digit = overlay(scrambled, substring(value, 1, 1), 1)
        numeric_cases = when(kind == "card", _with_luhn_digit(with_first_digit)).when(
            kind == "phone", with_first_digit
        )
        return numeric_cases.when(
            kind == "iban", _zero_check_digits(scrambled)
        ).otherwise(scrambled)

    def generate_from_seed(seed: Column) -> Column:
        octets = (
            _hash_index(seed, lit(position), lit(max_octet)) + 1
            for position, max_octet in enumerate((223, 254, 254, 254))
        )
        address = concat_ws(".", *(octet.cast("string") for octet in octets))
        scrambled = _scramble(
            template, seed, is_secret & value.rlike(r"\A[0-9a-f]+\z"), is_secret
        )
        return when(kind == "ip_address", address).otherwise(
            bind(scrambled, apply_format_rules)
        )

    return transform(
        array(hmac_sha256(key, concat_ws(":", lit(str(attempt)), kind, value))),
        generate_from_seed,
    )


def hmac_sha256(key: bytes, message: Column) -> Column:
    """Compute the HMAC-SHA256 (RFC 2104) of `message` as a binary column."""
    padded_key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(
        64, b"\0"
    )
    digest = message.cast("binary")
    for pad in (0x36, 0x5C):
        digest = unhex(
            sha2(concat(lit(bytes(byte ^ pad for byte in padded_key)), digest), 256)
        )
    return digest


def _scramble(value: Column, seed: Column, is_hex: Column, is_secret: Column) -> Column:
    alphabets = {
        character: alphabet for alphabet in _ALPHABETS for character in alphabet
    }
    alphabet_map = from_json(lit(json.dumps(alphabets)), "map<string, string>")

    def replace_character(
        character: Column, position: Column, use_hex: Column
    ) -> Column:
        script_cases = (
            when(character.rlike(rf"\p{{Is{name}}}"), letters)
            for name, letters in _SCRIPT_LETTERS.items()
        )
        letters = coalesce(*script_cases)
        alphabet = coalesce(
            when(use_hex, "0123456789abcdef"),
            try_element_at(alphabet_map, character),
            when(character == lower(character), letters).otherwise(upper(letters)),
            when(is_secret & ~character.isin("-", "_", "."), "!#$%&*+?"),
            character,
        )
        return bind(
            alphabet,
            lambda choices: substring(
                choices, _hash_index(seed, position, length(choices)) + 1, lit(1)
            ),
        )

    def scramble_value(use_hex: Column) -> Column:
        replaced = transform(
            _split_characters(value),
            lambda old, position: replace_character(old, position, use_hex),
        )
        return array_join(replaced, "")

    return bind(is_hex, scramble_value)


def _hash_index(seed: Column, position: Column, n_choices: Column) -> Column:
    digest = sha2(concat(seed, position.cast("string").cast("binary")), 256)
    return (conv(substring(digest, 1, 12), 16, 10).cast("long") % n_choices).cast("int")


def _with_luhn_digit(number: Column) -> Column:
    """Replace the last digit of `number` with a valid Luhn check digit."""
    payload = left(number, length(number) - 1)
    return concat(
        payload, pmod(-luhn_sum(concat(payload, lit("0"))), lit(10)).cast("string")
    )


def _zero_check_digits(account: Column) -> Column:
    return overlay(account, lit("00"), 1)


def _with_iban_check(country: Column, account: Column) -> Column:
    """Replace the first two characters of `account` with valid IBAN (ISO 13616) check digits."""
    bban = substr(account, lit(3))

    def update_mod97(acc: Column, character: Column) -> Column:
        return (
            acc * when(character > "9", 100).otherwise(10)
            + conv(character, 36, 10).cast("int")
        ) % 97

    remainder = aggregate(
        _split_characters(concat(bban, country, lit("00"))), lit(0), update_mod97
    )
    return concat(lpad((98 - remainder).cast("string"), 2, "0"), bban)


def _split_characters(text: Column) -> Column:
    return regexp_extract_all(text, lit("(?s)."), 0)


def _interleave(gaps: Column, items: Column) -> Column:
    return array_join(
        zip_with(gaps, items, lambda gap, item: concat_ws("", gap, item)), ""
    )
