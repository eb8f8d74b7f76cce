"""Mapping from each job that can be expressed in SQL to its reference query."""

from touchline.plans import (
    cleaning,
    cleaning_sql,
    diagnostics,
    diagnostics_sql,
    leftovers,
    leftovers_sql,
    linking,
    linking_sql,
    loading,
    loading_sql,
    profiles,
    profiles_sql,
    reports,
    reports_sql,
    scoring,
    scoring_sql,
    spellings,
    spellings_sql,
    streams,
    streams_sql,
    updates,
    updates_sql,
    validation,
    validation_sql,
)

JOBS_WITH_SQL = {
    cleaning.prepare_roster: cleaning_sql.PREPARED_ROSTER,
    cleaning.prepare_events: cleaning_sql.PREPARED_EVENTS,
    cleaning.parse_roster_measures: cleaning_sql.ROSTER_MEASURES,
    cleaning.fold_accents: cleaning_sql.FOLDED_DOCUMENTS,
    cleaning.save_prepared_roster: cleaning_sql.PREPARED_ROSTER,
    cleaning.saved_roster_keys: cleaning_sql.ROSTER_KEYS,
    diagnostics.linkage_funnel: diagnostics_sql.FUNNEL,
    diagnostics.doubtful_links: diagnostics_sql.SUSPECT_LINKS,
    diagnostics.link_precision_by_round: diagnostics_sql.PRECISION,
    diagnostics.link_coverage_by_season: diagnostics_sql.COVERAGE,
    diagnostics.goal_attribution_balance: diagnostics_sql.GOAL_RECONCILIATION,
    diagnostics.unmatched_player_reasons: diagnostics_sql.PLAYER_REASONS,
    diagnostics.unmatched_roster_reasons: diagnostics_sql.ROSTER_REASONS,
    diagnostics.ambiguous_match_keys: diagnostics_sql.AMBIGUOUS_KEYS,
    diagnostics.team_name_gaps: diagnostics_sql.TEAM_GAPS,
    diagnostics.team_alias_suggestions: diagnostics_sql.TEAM_ALIASES,
    leftovers.fuzzy_name_candidates: leftovers_sql.MISSPELLING_CANDIDATES,
    leftovers.reordered_name_candidates: leftovers_sql.REORDERING_CANDIDATES,
    leftovers.match_by_elimination: leftovers_sql.ELIMINATION_LINKS,
    leftovers.candidate_clusters: leftovers_sql.CANDIDATE_CLUSTERS,
    linking.match_exact_name: linking_sql.EXACT_NAME_LINKS,
    linking.match_initial_team: linking_sql.INITIAL_AND_TEAM_LINKS,
    linking.claimed_links_two_rounds: linking_sql.CLAIMED_AFTER_TWO,
    linking.match_initial: linking_sql.INITIAL_LINKS,
    linking.claimed_links_three_rounds: linking_sql.CLAIMED_AFTER_THREE,
    linking.match_last_name: linking_sql.LAST_NAME_LINKS,
    linking.claimed_links: linking_sql.CLAIMED_LINKS,
    linking.unscoped_links: linking_sql.UNSCOPED_LINKS,
    linking.match_cascade: linking_sql.ALL_LINKS,
    linking.match_configured_rounds: linking_sql.STRICT_LINKS,
    linking.match_cleaned_both_sides: linking_sql.LINKS_OF_CLEANED_PLAYERS,
    linking.links_as_of_game_date: linking_sql.LINKS_AS_OF_GAME_DATE,
    linking.match_with_learned_aliases: linking_sql.LINKS_WITH_LEARNED_ALIASES,
    linking.links_with_manual_verdicts: linking_sql.LINKS_WITH_MANUAL_VERDICTS,
    linking.player_summary: linking_sql.PLAYER_SUMMARY,
    linking.unscoped_summary: linking_sql.UNSCOPED_SUMMARY,
    linking.team_scoped_summary: linking_sql.TEAM_SCOPED_SUMMARY,
    linking.deduplicated_summary: linking_sql.DEDUPLICATED_SUMMARY,
    loading.files_to_summary: loading_sql.SUMMARY_FROM_FILES,
    loading.load_roster: loading_sql.LOADED_ROSTER,
    loading.load_match_events: loading_sql.LOADED_EVENTS,
    loading.load_games: loading_sql.LOADED_GAMES,
    loading.load_feed_with_options: loading_sql.EXPORTED_COLUMNS,
    loading.report_from_saved_build: loading_sql.DIGEST_OF_SAVED_BUILD,
    loading.csv_schema_inference: loading_sql.INFERRED_TYPES,
    loading.squad_sizes: loading_sql.SQUAD_SIZES,
    profiles.game_margins: profiles_sql.GAME_MARGINS,
    profiles.rows_due_for_update: profiles_sql.ROWS_DUE_FOR_UPDATE,
    profiles.delivery_delays: profiles_sql.DELIVERY_DELAYS,
    profiles.late_deliveries: profiles_sql.LATE_DELIVERIES,
    profiles.penalty_goals: profiles_sql.PENALTY_GOALS,
    profiles.bookings: profiles_sql.BOOKINGS,
    profiles.free_agents: profiles_sql.FREE_AGENTS,
    profiles.games_by_event_count: profiles_sql.GAMES_BY_EVENT_COUNT,
    profiles.reviews_with_names: profiles_sql.REVIEWS_WITH_NAMES,
    profiles.events_on_wrong_side: profiles_sql.EVENTS_ON_WRONG_SIDE,
    profiles.goals_by_position_and_season: profiles_sql.GOALS_BY_POSITION_AND_SEASON,
    profiles.events_per_game: profiles_sql.EVENTS_PER_GAME,
    profiles.events_without_game: profiles_sql.EVENTS_WITHOUT_GAME,
    profiles.reviews_of_unlinked_pairs: profiles_sql.REVIEWS_OF_UNLINKED_PAIRS,
    profiles.roster_namesakes: profiles_sql.ROSTER_NAMESAKES,
    profiles.player_teams: profiles_sql.PLAYER_TEAMS,
    profiles.teams_per_player: profiles_sql.TEAMS_PER_PLAYER,
    profiles.events_by_type: profiles_sql.EVENTS_BY_TYPE,
    profiles.team_goals: profiles_sql.TEAM_GOALS,
    profiles.latest_game_by_league: profiles_sql.LATEST_GAME_BY_LEAGUE,
    profiles.player_team_totals: profiles_sql.PLAYER_TEAM_TOTALS,
    profiles.median_finishing_by_position: profiles_sql.MEDIAN_FINISHING_BY_POSITION,
    profiles.team_scoring_rates: profiles_sql.TEAM_SCORING_RATES,
    profiles.repeated_games: profiles_sql.REPEATED_GAMES,
    profiles.event_count: profiles_sql.EVENT_COUNT,
    profiles.player_count: profiles_sql.PLAYER_COUNT,
    profiles.conversion_by_zone: profiles_sql.CONVERSION_BY_ZONE,
    profiles.games_by_arrival: profiles_sql.GAMES_BY_ARRIVAL,
    profiles.squad_lists: profiles_sql.SQUAD_LISTS,
    profiles.busiest_players: profiles_sql.BUSIEST_PLAYERS,
    reports.run_all_reports: reports_sql.REPORT_SIZES,
    reports.median_goals_by_height: reports_sql.MEDIAN_GOALS_BY_HEIGHT,
    reports.goals_at_height: reports_sql.GOALS_AT_HEIGHT,
    reports.top_positions: reports_sql.TOP_POSITIONS,
    reports.goals_per_game: reports_sql.GOALS_PER_GAME,
    reports.club_goals_per_game: reports_sql.CLUB_GOALS_PER_GAME,
    reports.duplicate_ids: reports_sql.DUPLICATE_IDS,
    reports.duplicate_players: reports_sql.DUPLICATE_PLAYERS,
    reports.inspect_players: reports_sql.INSPECTED_PLAYERS,
    reports.unmatched_players: reports_sql.UNMATCHED_PLAYERS,
    reports.matched_count: reports_sql.MATCHED_COUNT,
    reports.unmatched_scorer_count: reports_sql.UNMATCHED_SCORER_COUNT,
    reports.unmatched_roster_count: reports_sql.UNMATCHED_ROSTER_COUNT,
    reports.unmatched_roster: reports_sql.UNMATCHED_ROSTER,
    scoring.skill_goal_correlations: scoring_sql.CORRELATIONS,
    scoring.goals_by_skill_band: scoring_sql.SKILL_BANDS,
    scoring.goal_histogram_by_height: scoring_sql.GOAL_HISTOGRAM,
    scoring.goals_by_position_and_height: scoring_sql.POSITION_AND_HEIGHT,
    scoring.best_value_scorers: scoring_sql.BEST_VALUE,
    scoring.goals_per_ninety: scoring_sql.GOALS_PER_NINETY,
    scoring.player_season_summary: scoring_sql.SEASON_SUMMARY,
    scoring.season_top_scorers: scoring_sql.TOP_SCORERS,
    scoring.player_team_spells: scoring_sql.TEAM_SPELLS,
    scoring.rolling_scoring_form: scoring_sql.SCORING_FORM,
    scoring.team_strength_ratings: scoring_sql.TEAM_STRENGTH,
    scoring.events_with_roster_ids: scoring_sql.ATTRIBUTED_EVENTS,
    spellings.names_without_noise: spellings_sql.NAMES_WITHOUT_NOISE,
    spellings.normalized_names: spellings_sql.NORMALIZED_NAMES,
    spellings.initial_keys: spellings_sql.INITIAL_KEYS,
    spellings.last_name_keys: spellings_sql.LAST_NAME_KEYS,
    spellings.club_spellings: spellings_sql.CLUB_SPELLINGS,
    spellings.team_spellings: spellings_sql.TEAM_SPELLINGS,
    spellings.players_with_capitals: spellings_sql.PLAYERS_WITH_CAPITALS,
    spellings.players_with_false_spaces: spellings_sql.PLAYERS_WITH_NONSTANDARD_SPACES,
    spellings.players_with_hyphens: spellings_sql.PLAYERS_WITH_HYPHENS,
    spellings.players_without_first_name: spellings_sql.PLAYERS_WITHOUT_FIRST_NAME,
    spellings.roster_initials: spellings_sql.ROSTER_INITIALS,
    spellings.roster_labels: spellings_sql.ROSTER_LABELS,
    spellings.roster_name_forms: spellings_sql.ROSTER_NAME_FORMS,
    spellings.all_team_spellings: spellings_sql.ALL_TEAM_SPELLINGS,
    streams.stream_load_events: loading_sql.LOADED_EVENTS,
    streams.stream_event_upserts: streams_sql.CURRENT_EVENTS,
    streams.stream_player_totals: streams_sql.LINK_TOTALS,
    streams.stream_daily_team_goals: streams_sql.DAILY_TEAM_GOALS,
    streams.stream_events_to_games: streams_sql.EVENTS_WITH_GAMES,
    streams.stream_relink: linking_sql.ALL_LINKS,
    updates.roster_upsert: updates_sql.UPDATED_ROSTER,
    updates.link_changes_after_updates: updates_sql.LINK_CHANGES,
    updates.summary_incremental_refresh: updates_sql.REFRESHED_SUMMARY,
    validation.input_quality_report: validation_sql.INPUT_VIOLATIONS,
    validation.validate_events: validation_sql.EVENT_STATUSES,
    validation.score_reconciliation: validation_sql.RECONCILED_SCORES,
    validation.lineup_reconciliation: validation_sql.RECONCILED_LINEUPS,
}
