"""Literal replacement and accent folding for any text column."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

Replacements = Sequence[tuple[str, str]]

# Beyond its first two planes Unicode has only ideographs, tags and private-use characters.
_LETTER_CODE_POINTS = range(0x20000)


def replace_each(text: Column, replacements: Replacements) -> Column:
    """Apply ``(old, new)`` pairs in order as literal, case-sensitive substring replacements."""
    for old, new in replacements:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


@cache
def base_letters() -> dict[str, str]:
    """Map each character that Unicode names "X WITH ..." to the character named X.

    Matching by name also covers stroked letters such as ø and ł, which have no decomposition.
    """
    chars_by_name = {
        name: char
        for char in map(chr, _LETTER_CODE_POINTS)
        if (name := unicodedata.name(char, None))
    }
    base_names = {
        char: name.partition(" WITH")[0]
        for name, char in chars_by_name.items()
        if " WITH" in name
    }
    return {
        char: chars_by_name[base_name]
        for char, base_name in base_names.items()
        if base_name in chars_by_name
    }


def fold_accents(text: Column) -> Column:
    """Replace accented letters with their base letters, preserving case and length."""
    accent_map = base_letters()
    return F.translate(text, "".join(accent_map), "".join(accent_map.values()))


def count_accents(text: Column) -> Column:
    """Count the characters that ``fold_accents`` changes."""
    non_ascii = F.regexp_replace(text, r"\p{ASCII}+", "")
    return F.length(non_ascii) - F.length(
        F.translate(non_ascii, "".join(base_letters()), "")
    )


def words(text: Column) -> Column:
    """Split on spaces and return the distinct non-empty tokens, sorted."""
    return F.sort_array(F.array_distinct(F.array_remove(F.split(text, " "), "")))


def trigrams(text: Column) -> Column:
    """Return the distinct character trigrams, or an empty array for text under three characters."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(r"(?s)(?=(.{3}))."), 1))


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether the regular expression matches the entire string."""
    return text.rlike(rf"\A(?:{pattern})\z")
