"""Accent stripping and name normalization for the join keys between feeds and lookup tables.

Spark has no built-in Unicode normalization. To keep execution in the JVM, a per-character mapping is computed once
from the Unicode database and applied with ``translate``.
"""

import unicodedata
from collections.abc import Mapping
from functools import cache
from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    call_function,
    coalesce,
    expr,
    isnotnull,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    split,
    translate,
    trim,
    when,
)

from barrilake.functions.columns import ColumnOrName, as_column

# Word separators in names: hyphens, straight and curly apostrophes, and ASCII whitespace.
# A single space is already normalized, so it is not matched.
_WORD_SEPARATOR_PATTERN = r"[-'’\s](?:[-'’\s]++|(?<! ))"

# Unicode has no marks or decomposable characters outside these ranges.
_DIACRITIC_RANGES = (range(0x80, 0x30000), range(0xE0100, 0xE01F0))

# A compound character decomposes into multiple letters. This pattern accepts European and Middle Eastern scripts and
# punctuation, which contain neither compound characters nor spacing marks that need reordering.
_NO_COMPOUND_CHARS_PATTERN = r"\A[\x00-\u08FF\u1E00-\u206F]*+\z"

# Hangul syllable code points enumerate every combination of leading consonant, vowel and optional trailing consonant.
_HANGUL_SYLLABLES = range(0xAC00, 0xD7A4)
_HANGUL_LEADING_CONSONANTS = "".join(map(chr, range(0x1100, 0x1113)))
_HANGUL_VOWELS = "".join(map(chr, range(0x1161, 0x1176)))
_HANGUL_TRAILING_CONSONANTS = " " + "".join(map(chr, range(0x11A8, 0x11C3)))


@cache
def _build_folding_map() -> dict[str, str]:
    """Map characters to their NFD form without nonspacing marks, omitting unchanged characters and Hangul syllables."""
    folding_map = {}
    for character in map(chr, chain(*_DIACRITIC_RANGES)):
        needs_folding = unicodedata.category(
            character
        ) == "Mn" or not unicodedata.is_normalized("NFD", character)
        if needs_folding and ord(character) not in _HANGUL_SYLLABLES:
            decomposed = unicodedata.normalize("NFD", character)
            folding_map[character] = "".join(
                part for part in decomposed if unicodedata.category(part) != "Mn"
            )
    return folding_map


def _translate(text: Column, folding_map: Mapping[str, str]) -> Column:
    """Apply the single-character replacements in ``folding_map`` and delete characters mapped to an empty string."""
    replacements = {
        character: folded
        for character, folded in folding_map.items()
        if len(folded) == 1
    }
    deletions = [character for character, folded in folding_map.items() if not folded]
    return translate(
        text, "".join([*replacements, *deletions]), "".join(replacements.values())
    )


def _decompose_compound_chars(text: Column) -> Column:
    """Decompose each compound character into its component letters."""
    compound_map = ",".join(
        f"{character}:{folded}"
        for character, folded in _build_folding_map().items()
        if len(folded) > 1
    )
    syllable_index = f"(ascii(c) - {_HANGUL_SYLLABLES.start})"
    decompose_char = expr(f"""c -> CASE
            WHEN ascii(c) >= {_HANGUL_SYLLABLES.start} AND ascii(c) < {_HANGUL_SYLLABLES.stop} THEN concat(
                substring('{_HANGUL_LEADING_CONSONANTS}', int({syllable_index} / {len(_HANGUL_VOWELS) * len(_HANGUL_TRAILING_CONSONANTS)}) + 1, 1),
                substring('{_HANGUL_VOWELS}', int({syllable_index} / {len(_HANGUL_TRAILING_CONSONANTS)}) % {len(_HANGUL_VOWELS)} + 1, 1),
                trim(substring('{_HANGUL_TRAILING_CONSONANTS}', {syllable_index} % {len(_HANGUL_TRAILING_CONSONANTS)} + 1, 1)))
            ELSE coalesce(str_to_map('{compound_map}')[c], c) END""")
    return array_join(call_function("transform", split(text, ""), decompose_char), "")


@cache
def _get_combining_marks() -> tuple[str, str]:
    """Return the nonspacing and spacing marks subject to canonical reordering (nonzero combining class)."""
    marks = [
        mark
        for mark in map(chr, chain(*_DIACRITIC_RANGES))
        if unicodedata.category(mark) in ("Mn", "Mc")
    ]
    reorderable = [
        mark
        for mark in marks
        if all(map(unicodedata.combining, unicodedata.normalize("NFD", mark)))
    ]
    return tuple(
        "".join(mark for mark in reorderable if unicodedata.category(mark) == category)
        for category in ("Mn", "Mc")
    )


def _reorder_combining_marks(text: Column) -> Column:
    """Sort each run of reorderable marks by combining class, first dropping nonspacing ones (removed later anyway)."""
    nonspacing, spacing = _get_combining_marks()
    combining_classes = ",".join(
        f"{mark}:{unicodedata.combining(mark):03}" for mark in spacing
    )
    sort_run = expr(
        f"""run -> if(instr('{spacing}', left(run, 1)) = 0, run, array_join(
            array_sort(transform(split(run, ''), (c, i) -> struct(str_to_map('{combining_classes}')[c], i, c AS c))).c, ''))"""
    )
    stripped = translate(text, nonspacing, "")
    runs = regexp_extract_all(stripped, lit(f"[{spacing}]++|[^{spacing}]++"), 0)
    return array_join(call_function("transform", runs, sort_run), "")


def _decompose_unicode(text: Column) -> Column:
    """Apply the NFD steps that ``translate`` cannot. Only text that may need them takes the per-character slow path."""
    return when(text.rlike(_NO_COMPOUND_CHARS_PATTERN), text).otherwise(
        _reorder_combining_marks(_decompose_compound_chars(text))
    )


def strip_accents(text: ColumnOrName) -> Column:
    """Apply canonical decomposition (NFD) and remove nonspacing marks, in any script."""
    return _translate(_decompose_unicode(as_column(text)), _build_folding_map())


def name_key(name: ColumnOrName) -> Column:
    """Normalize a name into a join key: unaccented, lowercase and single-spaced. ``-`` yields an empty key."""
    name = as_column(name)
    unaccented = when(octet_length(name) == length(name), name).otherwise(
        strip_accents(name)
    )
    key = trim(lower(regexp_replace(unaccented, _WORD_SEPARATOR_PATTERN, " ")))
    # Coalescing to a literal tells Spark the key is null only if the name is, so null checks skip computing the key.
    return when(isnotnull(name), coalesce(key, lit("")))


def equals_ignoring_ascii_case(text: ColumnOrName, label: str) -> Column:
    """Compare to an ASCII label, ignoring case. ``lower`` alone would also fold characters such as the Kelvin sign."""
    return (lower(text) == label.lower()) & (octet_length(text) == len(label))
