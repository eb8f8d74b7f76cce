"""Estimate match probabilities without labels, from agreement on names, initials and teams.

This is the Fellegi-Sunter model fitted by expectation-maximization (EM), with the constraint that a
roster id matches at most one name in the event log. Every name is compared with every id, but the
cross join is never materialized: counting the names per id and agreement pattern is sufficient.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.names import normalize_name
from touchline.operators.hot_keys import join_aggregate
from touchline.operators.matching import select_player_keys
from touchline.sources.scratch import stage

log = logging.getLogger(__name__)

# Comparison fields and their agreement levels above "none", weakest first. A level applies when the
# column of that name is equal on both sides.
FIELDS = {
    "surname_agreement": ("surname",),
    "given_name_agreement": ("initial", "given_name"),
    "team_agreement": ("team",),
}
_PATTERN_SHAPE = tuple(len(levels) + 1 for levels in FIELDS.values())
_PATTERNS = list(np.ndindex(_PATTERN_SHAPE))

# Blocking rule: a candidate pair agrees on the surname, or on both the initial and the team.
_CANDIDATE_PATTERNS = [
    index
    for index, (surname, given, team) in enumerate(_PATTERNS)
    if surname or given and team
]

# A roster name is a single word, has a full given name, or has an initial. Each form has its own
# agreement rates.
_NUM_NAME_FORMS = 3


@dataclass(frozen=True)
class _MixtureModel:
    """The fraction of ids ``present`` in the log, and likelihood ratios by name form and pattern."""

    present: float
    ratios: np.ndarray
    settled: bool = False

    def chances(self, n_names: int) -> Column:
        """Return, per pattern, the probability that a given name with it matches the row's id."""
        odds = self.ratios * self.present / (1 - self.present) / n_names
        flat_odds = F.lit(odds.ravel())
        weights = F.slice(flat_odds, F.col("form") * len(_PATTERNS) + 1, len(_PATTERNS))
        total = F.aggregate(
            F.zip_with(weights, "names", lambda a, b: a * b),
            F.lit(1.0),
            lambda acc, x: acc + x,
        )
        return F.zip_with(
            weights, F.array_repeat(total, len(_PATTERNS)), lambda a, b: a / b
        )


def match_probabilities(
    events: DataFrame,
    roster: DataFrame,
    max_block_size: int = 32,
    tolerance: float = 0.002,
    max_iterations: int = 50,
) -> DataFrame:
    """Return every candidate (player, id) pair with its agreement levels and match probability.

    Candidates share the surname, or both the initial and the team. Low-probability pairs are kept.
    If more than ``max_block_size`` names agree with an id at least as strongly as a pattern, the
    names with that pattern, which are equally likely, are collapsed into one row: ``player`` is
    null, ``names`` is their count, and the probability is per name. Spellings that normalize to the
    same name get the same probability. ``settled`` is false if EM did not converge within
    ``max_iterations``.
    """
    spellings = stage(
        select_player_keys(events).select(
            "player",
            normalize_name(F.col("player")).alias("name"),
            F.col("event_team").alias("team"),
        )
    ).withColumn("name", _normalize_whitespace("name"))
    name_keys = stage(_build_pattern_keys(spellings, "name").drop("pattern").distinct())
    n_names = max(spellings.select("name").distinct().count(), 1)

    ids = roster.select(
        "id", _normalize_whitespace("name").alias("name"), F.col("club").alias("team")
    )
    name_form = F.col("name").contains(" ").cast("int") + F.col("name").rlike(
        r"^.\.? "
    ).cast("int")
    id_keys = stage(
        _build_pattern_keys(
            ids.withColumn("form", name_form).filter("name <> ''"), "id", "form"
        )
    )
    pattern_counts = stage(_count_names_per_pattern(id_keys, name_keys))

    model = _fit_em(pattern_counts, n_names, tolerance, max_iterations)
    probabilities = F.posexplode(model.chances(n_names)).alias(
        "pattern", "match_probability"
    )
    candidates = stage(
        pattern_counts.select("id", "names", "at_least", probabilities)
        .filter(F.col("pattern").isin(_CANDIDATE_PATTERNS))
        .withColumns(
            {name: F.col(name)[F.col("pattern")] for name in ("names", "at_least")}
        )
        .filter(F.col("names") > 0)
    )
    pairs = (
        candidates.filter(F.col("at_least") <= max_block_size)
        .join(id_keys, ["id", "pattern"])
        .join(name_keys, "key")
        # A key also matches names with stronger agreement; their exact pattern is the highest one.
        .groupBy("id", "name")
        .agg(F.max(F.struct("pattern", "match_probability")).alias("best"))
        .join(spellings.select("player", "name").distinct(), "name")
        .select("player", "id", "best.*", F.lit(1).alias("names"))
    )
    result = pairs.unionByName(
        candidates.filter(F.col("at_least") > max_block_size), allowMissingColumns=True
    )
    agreement_cols = [
        F.get(F.lit(_level_names(field)), "pattern").alias(field) for field in FIELDS
    ]
    converged = F.lit(model.settled).alias("settled")
    return result.select(
        "player", "id", *agreement_cols, "match_probability", "names", converged
    )


def _level_names(field: str) -> list[str]:
    """Return the name of each pattern's agreement level for ``field``."""
    axis = list(FIELDS).index(field)
    levels = ("none", *FIELDS[field])
    return [levels[pattern[axis]] for pattern in _PATTERNS]


def _normalize_whitespace(col_name: str) -> Column:
    return F.trim(F.regexp_replace(col_name, r"[\s\h]+", " "))


def _build_pattern_keys(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Build a join ``key`` per ``pattern``, equal for rows that agree at least that strongly."""
    name = F.col("name")
    given_name = F.when(name.contains(" "), F.substring_index(name, " ", 1)).otherwise(
        ""
    )
    df = df.withColumns(
        {
            "surname": F.substring_index(name, " ", -1),
            "given_name": given_name,
            "initial": given_name.substr(1, 1),
        }
    )
    keys = []
    for index, pattern in enumerate(_PATTERNS):
        key_cols = [
            levels[level - 1]
            for levels, level in zip(FIELDS.values(), pattern)
            if level
        ]
        keys.append(F.expr(" || ' ' || ".join([f"'{index}'", *key_cols])))
    return df.select(
        *passthrough_cols, F.posexplode(F.array(*keys)).alias("pattern", "key")
    )


def _count_names_per_pattern(id_keys: DataFrame, name_keys: DataFrame) -> DataFrame:
    """Count event names per id and pattern, exactly (``names``) and cumulatively (``at_least``)."""
    entry = F.struct("pattern", F.zeroifnull("count"))
    cumulative_counts = (
        join_aggregate(id_keys, name_keys.groupBy("key").count(), "key")
        .groupBy("id", "form")
        .agg(F.map_from_entries(F.collect_list(entry)).alias("n"))
    )
    # Inclusion-exclusion across all fields: exactly(level) = at_least(level) - at_least(level + 1).
    signs = np.ones((1, 1), dtype=int)
    for n_levels in _PATTERN_SHAPE:
        signs = np.kron(
            signs, np.eye(n_levels, dtype=int) - np.eye(n_levels, k=1, dtype=int)
        )
    exact_count_exprs = [
        " + ".join(f"{sign} * n[{i}]" for i, sign in enumerate(row) if sign)
        for row in signs
    ]
    names_expr = f"array({', '.join(exact_count_exprs)}) AS names"
    return cumulative_counts.selectExpr("id", "form", "n AS at_least", names_expr)


def _fit_em(
    pattern_counts: DataFrame, n_names: int, tolerance: float, max_iterations: int
) -> _MixtureModel:
    """Run EM until the expected match counts converge, starting from ratios favouring agreement."""
    n_ids = max(pattern_counts.count(), 1)
    agreeing_fields = np.count_nonzero(_PATTERNS, axis=1)
    model = _MixtureModel(
        0.5, np.tile(n_names ** (agreeing_fields / 2 - 0.25), (_NUM_NAME_FORMS, 1))
    )
    prev_matches = np.inf
    for _ in range(max_iterations):
        pairs, matches = _expected_matches(pattern_counts, model.chances(n_names))
        ratios = [
            _likelihood_ratios(*counts) for counts in zip(matches, pairs - matches)
        ]
        model = _MixtureModel((matches.sum() + 1) / (n_ids + 2), np.array(ratios))
        if np.abs(matches - prev_matches).max() <= tolerance * n_ids:
            return replace(model, settled=True)
        prev_matches = matches
    log.warning(
        "the match probabilities had not settled after %d iterations", max_iterations
    )
    return model


def _expected_matches(
    pattern_counts: DataFrame, probabilities: Column
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pair counts and expected match counts per name form and pattern (the E-step)."""
    sums = (
        pattern_counts.select(
            "form", "names", F.posexplode(probabilities).alias("pattern", "chance")
        )
        .withColumn("pairs", F.get("names", "pattern").cast("double"))
        .groupBy("form", "pattern")
        .agg(F.sum("pairs"), F.sum(F.col("pairs") * F.col("chance")))
    )
    totals = np.zeros((2, _NUM_NAME_FORMS, len(_PATTERNS)))
    for form, pattern, *values in sums.collect():
        totals[:, form, pattern] = values
    return totals[0], totals[1]


def _likelihood_ratios(matches: np.ndarray, non_matches: np.ndarray) -> np.ndarray:
    """Return each pattern's likelihood ratio, assuming conditionally independent fields.

    Ratios are constrained to be monotonic, so stronger agreement never lowers them.
    """
    ratios = np.ones(1)
    for axis, n_levels in enumerate(_PATTERN_SHAPE):
        levels = [pattern[axis] for pattern in _PATTERNS]
        match_counts = np.bincount(levels, matches, n_levels) + 0.5
        non_match_counts = np.bincount(levels, non_matches, n_levels) + 0.5
        ratio = (match_counts / match_counts.sum()) / (
            non_match_counts / non_match_counts.sum()
        )
        ratios = np.kron(ratios, np.minimum.accumulate(ratio[::-1])[::-1])
    return ratios
