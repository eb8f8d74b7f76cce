"""Normalize player and team names into match keys. All functions return null for null input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.functions.text import Replacements, fold_accents, replace_each

# Substrings of roster names that the event log omits or spells differently.
NAME_REPLACEMENTS: Replacements = ((" Jr", ""), ("-", ""), ("ð", "d"))

# Replacements that map roster clubs and event teams to a canonical spelling, applied in order.
CLUB_ALIASES: Replacements = (
    ("Utd", "United"),
    ("FC ", ""),
    ("Bayern München", "Bayern Munich"),
)
TEAM_ALIASES: Replacements = (
    ("Utd", "United"),
    ("FC ", ""),
    ("Tottenham", "Tottenham Hotspur"),
)


def strip_name_noise(name: Column) -> Column:
    """Remove the " Jr" suffix and hyphens, and replace ð with d."""
    return replace_each(name, NAME_REPLACEMENTS)


def normalize_name(name: Column) -> Column:
    """Normalize a name to the event log's format: strip noise, fold accents and lowercase."""
    return F.lower(fold_accents(strip_name_noise(name)))


def initial_key(name: Column) -> Column:
    """Abbreviate the first word to an initial, e.g. "kevo de brun" becomes "k. de brun"."""
    abbreviated = F.concat(F.left(name, F.lit(1)), F.lit(". "), last_name_key(name))
    return F.when(name.contains(" "), abbreviated).otherwise(name)


def last_name_key(name: Column) -> Column:
    """Return everything after the first space, or the whole name if it is a single word."""
    return F.substr(name, F.instr(name, " ") + 1)


def normalized_last_name(normalized_name: Column) -> Column:
    """Extract the last name from a normalized name, applying a second normalization pass.

    Lowercasing can expose noise the first pass missed: Ð becomes ð, which this pass maps to d.
    """
    return F.lower(fold_accents(last_name_key(strip_name_noise(normalized_name))))


def name_family(name: Column) -> Column:
    """Return a blocking key shared by a name, its initial key and its last name, in either source.

    The key is the last word, normalized to a fixed point. No name-key rule matches across
    families (blocks), so each family can be matched independently.
    """
    return normalize_name(normalize_name(F.substring_index(name, " ", -1)))


def canonical_club(club: Column, aliases: Replacements = CLUB_ALIASES) -> Column:
    """Canonicalize a roster club name for matching."""
    return replace_each(club, aliases)


def canonical_team(team: Column, aliases: Replacements = TEAM_ALIASES) -> Column:
    """Canonicalize an event team name. Not idempotent: each call expands "Tottenham" again."""
    return replace_each(team, aliases)
