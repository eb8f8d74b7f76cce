"""Brute-force Python reference implementations that favor clarity over speed."""

from __future__ import annotations

from collections import Counter
from itertools import count, product


def cascade(players: list[dict], roster: list[dict], match_rounds) -> list[tuple]:
    """Return the ``(player, id, club, match_round)`` links between prepared rows."""
    club_by_id = {row["id"]: row["club"] for row in roster}
    links = []
    for round_no, match_round in enumerate(match_rounds, 1):
        candidates = {
            (event["player"], roster_row["id"])
            for event, roster_row in product(players, roster)
            if event["player"] is not None
            and all(
                event[a] is not None and event[a] == roster_row[b]
                for a, b in match_round.on.items()
            )
        }
        linked = {node for link in links for node in link[:2]}
        unlinked_pairs = [pair for pair in candidates if linked.isdisjoint(pair)]
        degrees = Counter(node for pair in unlinked_pairs for node in pair)
        if match_round.per_club:
            matches = [pair for pair in candidates if degrees[pair[1]] == 1]
        else:
            matches = [
                pair
                for pair in unlinked_pairs
                if degrees[pair[0]] == degrees[pair[1]] == 1
            ]
        links += [
            (player, roster_id, club_by_id[roster_id], round_no)
            for player, roster_id in matches
        ]
    return links


def edit_distance(left: str, right: str) -> int:
    previous = list(range(len(right) + 1))
    for row, a in enumerate(left, 1):
        current = [row]
        for column, b in enumerate(right):
            substitution_cost = previous[column] + (a != b)
            current.append(
                min(substitution_cost, previous[column + 1] + 1, current[-1] + 1)
            )
        previous = current
    return previous[-1]


def trigram_similarity(left: str, right: str) -> float:
    a, b = ({text[i : i + 3] for i in range(len(text) - 2)} for text in (left, right))
    return len(a & b) / len(a | b) if a and b else 0.0


def elimination(candidates: set[tuple]) -> list[tuple]:
    links = []
    for pass_no in count(1):
        candidate_counts = Counter(player for player, _ in candidates)
        proposals = [pair for pair in candidates if candidate_counts[pair[0]] == 1]
        proposal_counts = Counter(roster_id for _, roster_id in proposals)
        new_links = [
            (player, roster_id, pass_no)
            for player, roster_id in proposals
            if proposal_counts[roster_id] == 1
        ]
        if not new_links:
            return links
        links += new_links
        candidates = {pair for pair in candidates if proposal_counts[pair[1]] != 1}


def max_matching_size(candidates: set[tuple]) -> int:
    adjacency, player_by_id = {}, {}
    for player, roster_id in candidates:
        adjacency.setdefault(player, []).append(roster_id)

    def try_augment(player, visited):
        for roster_id in adjacency[player]:
            if roster_id not in visited:
                visited.add(roster_id)
                if roster_id not in player_by_id or try_augment(
                    player_by_id[roster_id], visited
                ):
                    player_by_id[roster_id] = player
                    return True
        return False

    return sum(try_augment(player, set()) for player in adjacency)


def components(edges: list[tuple]) -> set[frozenset]:
    groups: set[frozenset] = set()
    for edge in edges:
        overlapping = {group for group in groups if not group.isdisjoint(edge)}
        groups = groups - overlapping | {frozenset(edge).union(*overlapping)}
    return groups


def area_under_roc(labels: list[int], scores: list[float]) -> float:
    positives = Counter(score for label, score in zip(labels, scores) if label)
    negatives = Counter(score for label, score in zip(labels, scores) if not label)
    u_statistic = sum(
        n_pos * n_neg * ((pos_score > neg_score) + (pos_score == neg_score) / 2)
        for (pos_score, n_pos), (neg_score, n_neg) in product(
            positives.items(), negatives.items()
        )
    )
    return u_statistic / positives.total() / negatives.total()
