"""Run one or all of the standard reports against a saved player summary."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from touchline.concurrency import run_concurrently
from touchline.operators import analyses, audits
from touchline.operators.table_build import SavedBuild
from touchline.sources.tables import create_literal_df
from touchline.sources.warehouse import Warehouse

# Reports that only count the rows of another report, keyed by that source report.
_COUNT_REPORTS = {
    "unmatched_players": ("unmatched_scorer_count", audits.scorer_count),
    "unmatched_roster": ("unmatched_roster_count", audits.head_count),
}


def get_standard_reports(
    summary: DataFrame, team_totals: DataFrame, roster: DataFrame
) -> dict[str, Callable[..., DataFrame]]:
    """Return the five analyses and eight audits by name, as callables taking report parameters."""
    reports = {
        "median_goals_by_height": partial(analyses.median_goals_by_height, summary),
        "goals_at_height": partial(analyses.goals_at_height, summary),
        "top_positions": partial(analyses.top_positions, summary),
        "goals_per_game": partial(analyses.goals_per_game, summary),
        "club_goals_per_game": partial(analyses.club_goals_per_game, summary),
        "duplicate_ids": partial(audits.repeated_values, summary, "id"),
        "duplicate_players": partial(audits.repeated_values, summary, "player"),
        "inspect_players": partial(audits.inspect_players, summary),
        "matched_count": partial(audits.head_count, summary),
        "unmatched_players": partial(audits.unmatched_players, team_totals, summary),
        "unmatched_roster": partial(audits.unmatched_roster, roster, summary),
    }

    def run_count_report(
        source_name: str, count_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        return count_fn(reports[source_name]())

    return reports | {
        name: partial(run_count_report, source_name, count_fn)
        for source_name, (name, count_fn) in _COUNT_REPORTS.items()
    }


def load_saved_reports(
    spark: SparkSession, folder: str
) -> dict[str, Callable[..., DataFrame]]:
    """Return the standard reports for the build in ``folder``. None of them reads the event log."""
    build = SavedBuild(Warehouse(spark, folder))
    return get_standard_reports(build.player_summary, build.team_totals, build.roster)


def run_report(spark: SparkSession, folder: str, name: str, **parameters) -> DataFrame:
    """Run one report on the build in ``folder`` with the given height, threshold, limit or names."""
    reports = load_saved_reports(spark, folder)
    if name not in reports:
        raise ValueError(f"there is no report {name}; choose from {', '.join(reports)}")
    return reports[name](**parameters)


def publish_reports(
    warehouse: Warehouse, team_totals: DataFrame, roster: DataFrame
) -> DataFrame:
    """Run every report on the warehouse's ``player_summary`` and publish each as a table there.

    Returns ``(report, row_count)``, counted from the published tables.
    """
    reports = get_standard_reports(
        warehouse.read("player_summary"), team_totals, roster
    )

    def publish_report(name: str, df: DataFrame | None = None) -> list[tuple[str, int]]:
        published_df = warehouse.publish(name, reports[name]() if df is None else df)
        count_report, count_fn = _COUNT_REPORTS.get(name, (None, None))
        return [
            (name, published_df.count()),
            *(
                publish_report(count_report, count_fn(published_df))
                if count_report
                else ()
            ),
        ]

    count_reports = {count_report for count_report, _ in _COUNT_REPORTS.values()}
    # The audits are listed last but take the longest, so start them first.
    independent_reports = [
        name for name in reversed(reports) if name not in count_reports
    ]
    results = run_concurrently(warehouse.spark, publish_report, independent_reports)
    row_counts = [entry for result in reversed(results) for entry in result]
    return create_literal_df(
        warehouse.spark, row_counts, "report string, row_count bigint"
    )
