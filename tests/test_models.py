"""Evaluate the models on held-out data."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.brute_force import area_under_roc
from tests.support import assert_same_rows, rows_of, table
from tests.worlds import make_events_df, make_roster_df
from touchline.models.game_goals import expected_game_goals
from touchline.models.goal_rate import predict_goal_rates
from touchline.models.link_classifier import score_reviews
from touchline.models.link_mixture import match_probabilities
from touchline.models.shots import goals_above_expected, score_shots
from touchline.models.styles import cluster_playing_styles, skill_components
from touchline.plans.dataset import Dataset
from touchline.sources.schemas import RATING_COLUMNS, ROSTER_SCHEMA
from touchline.sources.tables import create_literal_df

TOTALS_SCHEMA = "id bigint, sum_goals bigint, num_of_games bigint"


@pytest.fixture
def data(spark, sample_dir, shared_linkage):
    return Dataset(spark, sample_dir)


def to_pandas_df(df):
    return df.toArrow().to_pandas()


def flip_held_out_labels(df, label_col, held_out_condition):
    return df.withColumn(
        label_col, F.expr(f"if({held_out_condition}, 1 - {label_col}, {label_col})")
    )


def test_goal_rates_beat_mean_baseline_without_label_leakage(data):
    predicted_df = predict_goal_rates(data.roster, data.summary.rows)
    rates = to_pandas_df(predicted_df)
    train = rates[rates.split == "train"]
    test = rates[rates.split == "test"]
    assert (
        len(rates) == data.roster.count()
        and (test.id % 5 == 0).all()
        and len(test) >= 50
    )
    assert np.isfinite(rates.predicted_rate).all() and (rates.predicted_rate >= 0).all()
    mse = ((test.actual_rate - test.predicted_rate) ** 2).mean()
    assert mse <= 0.6 * ((test.actual_rate - train.actual_rate.mean()) ** 2).mean()

    rescored_df = predict_goal_rates(
        data.roster, flip_held_out_labels(data.summary.rows, "sum_goals", "id % 5 = 0")
    )
    assert_same_rows(
        *(rows_of(df, "id", "predicted_rate") for df in (predicted_df, rescored_df))
    )


@pytest.mark.parametrize(
    ("totals", "expected"),
    [
        ([], None),
        ([(5, 9, 20)], None),
        ([(1, 0, 20), (2, 0, 30)], 0),
        ([(1, 5, 20)], 0.25),
    ],
    ids=["nothing", "only test rows", "no goals", "one row"],
)
def test_goal_rates_with_empty_or_degenerate_training_data(spark, totals, expected):
    roster = make_roster_df(spark, (1, "a"), (2, "b"), (5, None))
    for row in predict_goal_rates(
        roster, create_literal_df(spark, totals, TOTALS_SCHEMA)
    ).collect():
        assert row.predicted_rate == pytest.approx(expected, abs=1e-3)


def test_shot_scores_are_ranked_and_calibrated_without_label_leakage(data):
    scored_df = score_shots(data.events, data.roster, data.linkage)
    shots = to_pandas_df(scored_df)
    test = shots[shots.split == "test"]
    assert shots.id_event.is_unique and shots.goal_probability.between(0, 1).all()
    assert area_under_roc(test.is_goal, test.goal_probability) >= 0.78
    assert test.goal_probability.mean() == pytest.approx(test.is_goal.mean(), abs=0.03)

    events = flip_held_out_labels(data.events, "is_goal", "event_ts >= '2022-08-01'")
    rescored = to_pandas_df(score_shots(events, data.roster, data.linkage)).merge(
        shots, on="id_event"
    )
    assert np.allclose(
        rescored.goal_probability_x, rescored.goal_probability_y, atol=1e-9
    )


def test_goals_above_expected(spark):
    shots = [(1, 1, 0.5)] * 4 + [(None, 1, 0.1), (2, 0, 0.0)]
    shots_df = create_literal_df(
        spark, shots, "sole_id bigint, is_goal int, goal_probability double"
    )
    assert rows_of(goals_above_expected(shots_df)) == [
        (1, 4, 4, 2.0, 2.0),
        (2, 1, 0, 0.0, None),
    ]


def test_reviewed_pairs_are_ranked_without_label_leakage(spark, data):
    reviews = data.table("link_reviews")
    reviews = reviews.union(
        create_literal_df(spark, [(-1, "nobody", -7, None)], reviews.schema)
    )
    scored = to_pandas_df(score_reviews(reviews, data.linkage)).merge(
        to_pandas_df(reviews)
    )
    test = scored[scored.split == "test"]
    assert (
        len(scored) == reviews.count() and scored.match_probability.between(0, 1).all()
    )
    assert (scored.groupby(["player", "id"]).match_probability.nunique() == 1).all()
    assert area_under_roc(test.is_match, test.match_probability) >= 0.9

    rescored = to_pandas_df(
        score_reviews(
            flip_held_out_labels(reviews, "is_match", "id % 5 = 0"), data.linkage
        )
    )
    rescored = rescored.merge(scored, on="review_id")
    assert np.allclose(
        rescored.match_probability_x, rescored.match_probability_y, atol=1e-9
    )


def test_unsupervised_match_probabilities_agree_with_manual_reviews(data):
    pairs = to_pandas_df(match_probabilities(data.events, data.roster))
    assert pairs.settled.all() and not pairs.dropna().duplicated(["player", "id"]).any()
    labeled_pairs = to_pandas_df(data.table("link_reviews").dropna()).merge(
        pairs, "left", ["player", "id"]
    )
    probabilities = labeled_pairs.match_probability.fillna(0)
    assert area_under_roc(labeled_pairs.is_match, probabilities) >= 0.9
    assert labeled_pairs.is_match[probabilities > 0.9].mean() >= 0.9


@pytest.mark.parametrize("twins", [2, 25, 50])
def test_match_probability_is_split_evenly_among_indistinguishable_players(
    spark, twins
):
    players = [(f"{chr(97 + n % 26)}x name{n}", f"club {n % 20}") for n in range(200)]
    roster_rows = [
        (n, f"{player[0]}. name{n}", club) for n, (player, club) in enumerate(players)
    ]
    ambiguous_players = [(f"a{i:02} twin", "club 1") for i in range(twins)]
    pairs_df = match_probabilities(
        make_events_df(spark, *players, *ambiguous_players),
        make_roster_df(spark, *roster_rows, (-1, "A. Twin", "club 1")),
    )
    expected = (
        [(None, twins)]
        if twins == 50
        else [(player, 1) for player, _ in ambiguous_players]
    )
    assert rows_of(pairs_df.where("id = -1")) == [
        (
            player,
            -1,
            "surname",
            "initial",
            "team",
            pytest.approx(1 / twins, rel=0.02),
            name_count,
            True,
        )
        for player, name_count in expected
    ]


def test_unconverged_fit_is_flagged_and_logged(data, caplog):
    assert (
        not match_probabilities(data.events, data.roster, max_iterations=1)
        .first()
        .settled
    )
    assert "not settled" in caplog.text


def test_game_goals_beat_per_side_mean_baseline_without_label_leakage(spark, large_dir):
    data = Dataset(spark, large_dir)
    inputs = (data.table("lineups"), data.roster, data.linkage)
    predictions = to_pandas_df(expected_game_goals(data.games, *inputs))
    train = predictions[predictions.split == "train"]
    test = predictions[predictions.split == "test"]
    assert (
        len(predictions) == 2 * data.games.distinct().count()
        and (predictions.expected_goals >= 0).all()
    )
    baseline_mse = (
        (test.goals - test.side.map(train.groupby("side").goals.mean())) ** 2
    ).mean()
    assert ((test.goals - test.expected_goals) ** 2).mean() <= 0.97 * baseline_mse

    games = data.games.withColumn(
        "home_goals", F.expr("if(date >= '2022-08-01', 9, home_goals)")
    )
    rescored = to_pandas_df(expected_game_goals(games, *inputs)).merge(
        predictions, on=["id_odsp", "side"]
    )
    assert np.allclose(rescored.expected_goals_x, rescored.expected_goals_y, atol=1e-9)


def test_style_clusters_are_compact_and_report_distance_to_centroid(data):
    styles = to_pandas_df(
        cluster_playing_styles(data.roster, data.summary.rows).join(data.roster, "id")
    )
    assert len(styles) == data.roster.dropna(subset=list(RATING_COLUMNS)).count()
    vectors = styles[list(RATING_COLUMNS)].to_numpy(float)
    centroids = styles.groupby("style")[list(RATING_COLUMNS)].mean().to_numpy()
    distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    assert np.allclose(
        styles.distance, distances[np.arange(len(styles)), styles["style"]]
    )
    assert (distances.argmin(axis=1) == styles["style"]).mean() >= 0.95
    assert (styles.distance**2).sum() <= 0.4 * vectors.var(axis=0).sum() * len(vectors)

    totals = styles.merge(
        to_pandas_df(data.summary.rows.dropna(subset=["sum_goals"])), on="id"
    )
    for _, members in totals.groupby("style"):
        assert np.allclose(
            members.style_rate, members.sum_goals.sum() / members.num_of_games.sum()
        )


def test_principal_components_match_eigendecomposition(data):
    vectors = to_pandas_df(data.roster.select(*RATING_COLUMNS).dropna()).to_numpy(float)
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(vectors.T))
    actual = to_pandas_df(skill_components(data.roster))
    assert len(actual) == 102
    for component, rows in actual.groupby("component"):
        expected_loadings = eigenvectors[:, -component] * np.sign(
            max(eigenvectors[:, -component], key=abs)
        )
        assert np.allclose(
            rows.set_index("skill").loading[list(RATING_COLUMNS)], expected_loadings
        )
        assert np.allclose(
            rows.variance_share, eigenvalues[-component] / eigenvalues.sum()
        )


@pytest.mark.parametrize("kinds", [1, 3])
def test_fewer_distinct_rating_vectors_than_clusters(spark, kinds):
    rows = [
        {"id": n, **dict.fromkeys(RATING_COLUMNS, 61 + n % kinds)} for n in range(6)
    ]
    roster = table(spark, ROSTER_SCHEMA, rows)
    assert skill_components(roster).isEmpty() == (kinds == 1)
    styles = cluster_playing_styles(roster, create_literal_df(spark, [], TOTALS_SCHEMA))
    assert rows_of(styles.drop("style")) == [(n, 0.0, None) for n in range(6)]
    assert styles.select("style").distinct().count() == kinds
