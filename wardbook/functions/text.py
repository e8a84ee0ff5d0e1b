"""Normalised string comparison and display names.

The database treats strings as equal when they differ only in case, accents or trailing spaces.
`loose` normalises a string to a plain key instead of applying a collation: plain keys still allow
hash aggregation and hash joins, and can be written to Parquet or held in streaming state.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable
from functools import cache
from itertools import chain, filterfalse

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    least,
    length,
    lit,
    lower,
    octet_length,
    rlike,
    rtrim,
    split,
    substr,
    transform,
    translate,
    when,
)

# Non-ASCII code point ranges that contain decomposable characters or combining marks.
_CODE_POINT_RANGES = (
    range(0x80, 0x20000),
    range(0x2F800, 0x2FA20),
    range(0xE0100, 0xE01F0),
)

# A Hangul syllable's code point encodes its leading consonant, vowel and final consonant.
_HANGUL_SYLLABLE_PATTERN = "[\uac00-\ud7a3]"
_LEADS, _VOWELS, _FINALS = (
    "".join(map(chr, code_points))
    for code_points in (
        range(0x1100, 0x1113),
        range(0x1161, 0x1176),
        range(0x11A8, 0x11C3),
    )
)


def _is_combining_mark(character: str) -> bool:
    return unicodedata.category(character).startswith("M")


@cache
def _build_accent_mapping() -> tuple[str, str, str]:
    """Return lowercase characters that decompose to one base, those bases, and combining marks."""
    bases, marks = {}, []
    for character in map(chr, chain(*_CODE_POINT_RANGES)):
        if _is_combining_mark(character):
            marks.append(character)
        elif unicodedata.decomposition(character) and character == character.lower():
            base = "".join(
                filterfalse(_is_combining_mark, unicodedata.normalize("NFD", character))
            )
            if len(base) == 1 and base != character:
                bases[character] = base
    return "".join(bases), "".join(bases.values()), "".join(marks)


def _fold_case_and_accents(text: Column | str) -> Column:
    accented, bases, marks = _build_accent_mapping()
    lowercased = lower(text)
    is_ascii = length(text) == octet_length(text)
    # `translate` drops characters that have no replacement, which removes the combining marks.
    return when(is_ascii, lowercased).otherwise(
        translate(lowercased, accented + marks, bases)
    )


def folded(text: Column | str) -> Column:
    """Lowercase `text`, strip accents and decompose Hangul syllables into jamo."""
    unaccented = _fold_case_and_accents(text)
    decomposed = array_join(transform(split(unaccented, ""), _decompose_hangul), "")
    has_hangul = (length(text) < octet_length(text)) & rlike(
        text, lit(_HANGUL_SYLLABLE_PATTERN)
    )
    return when(has_hangul, decomposed).otherwise(unaccented)


def _decompose_hangul(character: Column) -> Column:
    offset = F.ascii(character) - 0xAC00
    lead = substr(lit(_LEADS), (offset / 588).cast("int") + 1, lit(1))
    vowel = substr(lit(_VOWELS), (offset % 588 / 28).cast("int") + 1, lit(1))
    final = substr(lit(_FINALS), offset % 28, least(offset % 28, lit(1)))
    return when(
        character.rlike(_HANGUL_SYLLABLE_PATTERN), concat(lead, vowel, final)
    ).otherwise(character)


def loose(text: Column | str) -> Column:
    """Return a comparison key for `text` that ignores case, accents and trailing spaces."""
    return rtrim(folded(text))


def normalise_for_literals(text: Column | str, literals: Iterable[str]) -> Column:
    """Normalise `text` for comparison with the `normalise_literal` of any of `literals`.

    Produces the same matches as `loose`. Hangul cannot match ASCII, so decomposition is skipped
    when all literals are ASCII, which keeps the plan eligible for codegen.
    """
    return (
        rtrim(_fold_case_and_accents(text))
        if all(map(str.isascii, literals))
        else loose(text)
    )


def normalise_literal(text: str) -> str:
    """Apply the same normalisation as `loose` to a Python string."""
    translation_table = (
        {} if text.isascii() else str.maketrans(*_build_accent_mapping())
    )
    return unicodedata.normalize(
        "NFD", text.lower().translate(translation_table)
    ).rstrip(" ")


def register_sql_functions(spark: SparkSession) -> None:
    """Register `folded(text)` and `loose(text)` as temporary SQL functions in the session."""
    accented, bases, marks = _build_accent_mapping()
    offset = f"(ascii(c) - {0xAC00})"
    jamo = f"""if(c not rlike '{_HANGUL_SYLLABLE_PATTERN}', c, concat(
        substr('{_LEADS}', int({offset} / 588) + 1, 1),
        substr('{_VOWELS}', int({offset} % 588 / 28) + 1, 1),
        substr('{_FINALS}', {offset} % 28, least({offset} % 28, 1))))"""
    characters = f"split(translate(lower(text), '{accented}{marks}', '{bases}'), '')"
    body = f"""if(length(text) = octet_length(text), lower(text),
        array_join(transform({characters}, c -> {jamo}), ''))"""
    for name, return_expr in (("folded", body), ("loose", f"rtrim({body})")):
        signature = f"{name}(text string) returns string"
        spark.sql(
            f"create or replace temporary function {signature} return {return_expr}"
        )


def normalised_equals(text: Column | str, literal: str) -> Column:
    """Check whether `text` equals `literal`, ignoring case, accents and trailing spaces."""
    return normalise_for_literals(text, [literal]) == normalise_literal(literal)


def normalised_contains(text: Column | str, substring: str) -> Column:
    """Check whether `text` contains `substring`, ignoring case and accents."""
    fold = _fold_case_and_accents if substring.isascii() else folded
    return fold(text).contains(fold(lit(substring)))


def full_name() -> Column:
    """Concatenate `first_name` and `last_name` with a space; null if either is null."""
    return concat("first_name", lit(" "), "last_name")
