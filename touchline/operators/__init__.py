"""DataFrame transformations and the persisted tables they maintain.

- Core pipeline: ``feeds``, ``prepare``, ``match_rules``, ``matching``, ``summary``,
  ``table_build``.
- Reports: ``analyses``, ``audits``, ``report_run``, ``attribution``, ``timelines``,
  ``team_strength``, ``lineups``.
- Data quality: ``quality`` and ``type_inference`` for the inputs, ``link_quality`` for the links.
- Matching beyond the exact rules: ``dated_matching``, ``near_names``, ``elimination``,
  ``candidate_graph``, ``assignment``, ``link_repair``.
- Incremental updates: ``stored_state``, ``incremental``, ``roster_updates``, ``families``.
- Approximate algorithms: ``sketches``, ``similar_names``, ``similar_players``.
- Skew handling: ``hot_keys``, ``key_groups``, ``group_solver``, ``components``, ``sequences``.
- Pre-shuffle filtering: ``sieve``.
"""
