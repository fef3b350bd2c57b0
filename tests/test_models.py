"""Tests for model accuracy on held-out rows and for data leakage from those rows into predictions."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, when

from meadowgrid.models.early_travellers import score_test_bees
from meadowgrid.models.forecast import forecast_last_minutes
from meadowgrid.models.next_square import predict_last_squares
from meadowgrid.models.range_clusters import cluster_ranges
from meadowgrid.models.unusual_tracks import score_tracks
from meadowgrid.sources.tables import read_landings
from tests.comparing import assert_same_rows, collect_sorted_rows, sql_rows
from tests.made_up import make_valid_landings

TRACK_WINDOW = "(PARTITION BY bee_id ORDER BY ts, landing_id)"


@pytest.fixture(scope="module")
def landings(spark, sample_dir):
    return read_landings(spark, sample_dir)


def move_to_square_zero(landings_df, condition):
    return landings_df.withColumn(
        "square_id", when(condition, 0).otherwise(col("square_id"))
    )


def test_next_square_beats_same_square_baseline_without_label_leakage(landings):
    predictions_df = predict_last_squares(landings)
    rows = collect_sorted_rows(predictions_df)
    assert sum(row[3] == row[2] for row in rows) > 1.2 * sum(
        row[1] == row[2] for row in rows
    )
    is_held_out = expr(
        f"lead(ts) OVER {TRACK_WINDOW} IS NULL AND row_number() OVER {TRACK_WINDOW} >= 5"
    )
    masked_predictions_df = predict_last_squares(
        move_to_square_zero(landings, is_held_out)
    )
    assert_same_rows(
        masked_predictions_df.drop("actual_square"),
        predictions_df.drop("actual_square"),
    )


def test_next_square_holds_out_last_landing_of_long_tracks(spark, awkward_dir):
    rows = collect_sorted_rows(predict_last_squares(read_landings(spark, awkward_dir)))
    assert all(0 <= row[3] < 100 for row in rows)
    assert [row[:3] for row in rows] == sql_rows(
        """SELECT bee_id, from_square, square_id FROM track_steps
           QUALIFY step_no >= 5 AND step_no = count(*) OVER (PARTITION BY bee_id)""",
        awkward_dir,
    )


def test_travellers_score_higher_using_only_first_two_landings(landings):
    scores_df = score_test_bees(landings)
    rows = collect_sorted_rows(scores_df)
    positive_scores, negative_scores = (
        np.array([row[2] for row in rows if row[1] is label]) for label in (True, False)
    )
    assert (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2 >= 0.75
    is_held_out = expr(
        f"first(ts) OVER {TRACK_WINDOW} % 5 = 0 AND row_number() OVER {TRACK_WINDOW} > 2"
    )
    masked_scores_df = score_test_bees(move_to_square_zero(landings, is_held_out))
    assert_same_rows(
        masked_scores_df.drop("is_traveller"), scores_df.drop("is_traveller")
    )


def test_every_test_bee_gets_a_probability(spark, awkward_dir):
    rows = collect_sorted_rows(score_test_bees(read_landings(spark, awkward_dir)))
    assert all(0 <= row[2] <= 1 for row in rows)
    assert [row[:2] for row in rows] == sql_rows(
        """SELECT bee_id, count(DISTINCT square_id) > 2 FROM usable_landings
           GROUP BY bee_id HAVING count(*) > 1 AND min(ts) % 5 = 0""",
        awkward_dir,
    )


def test_single_class_training_set_gives_constant_score(spark):
    non_travellers_df = make_valid_landings(
        spark,
        [("train", 1, 0, 0), ("train", 2, 0, 0), ("test", 5, 0, 0), ("test", 6, 1, 0)],
    )
    assert collect_sorted_rows(score_test_bees(non_travellers_df)) == [
        ("test", False, 0)
    ]


def test_forecast_beats_naive_baseline_without_lookahead(landings, sample_dir):
    minute_rows = sql_rows(
        "SELECT ts // 60 * 60, square_id, count(*) FROM usable_landings GROUP BY ALL",
        sample_dir,
    )
    counts = {row[:2]: row[2] for row in minute_rows}
    last_minute = minute_rows[-1][0]
    forecasts_df = forecast_last_minutes(landings)
    rows = collect_sorted_rows(forecasts_df)
    expected_keys = [
        (minute, square)
        for minute in range(last_minute - 29 * 60, last_minute + 1, 60)
        for square in range(100)
    ]
    assert [row[:3] for row in rows] == [
        (*key, counts.get(key, 0)) for key in expected_keys
    ]
    naive_error = sum(
        (actual - counts.get((minute - 60, square), 0)) ** 2
        for minute, square, actual, _ in rows
    )
    assert (
        sum((actual - forecast) ** 2 for _, _, actual, forecast in rows) < naive_error
    )

    up_to_cutoff = col("window_start") <= last_minute - 600
    masked_forecasts_df = forecast_last_minutes(
        move_to_square_zero(landings, col("ts") >= last_minute - 600)
    )
    assert_same_rows(
        masked_forecasts_df.where(up_to_cutoff).drop("landing_count"),
        forecasts_df.where(up_to_cutoff).drop("landing_count"),
    )


def test_forecasts_are_finite_without_any_history(spark):
    rows = collect_sorted_rows(
        forecast_last_minutes(
            make_valid_landings(spark, [("a", 0, 0, 0), ("a", 61, 0, 0)])
        )
    )
    assert len(rows) == 3000 and all(
        math.isfinite(row[3]) and row[3] >= 0 for row in rows
    )


def test_four_clusters_explain_at_least_half_of_variance(landings):
    bees_pdf = cluster_ranges(landings).toArrow().to_pandas()
    features = bees_pdf[["centre_x", "centre_y", "radius"]]
    within_cluster_sse = (
        ((features - features.groupby(bees_pdf.cluster_id).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert set(bees_pdf.cluster_id) == {0, 1, 2, 3}
    assert (
        within_cluster_sse <= 0.5 * ((features - features.mean()) ** 2).to_numpy().sum()
    )
    assert bees_pdf.groupby(list(features)).cluster_id.nunique().max() == 1


def test_fewer_ranges_than_clusters(spark):
    landings_df = make_valid_landings(
        spark, [("a", 1, 0, 0), ("b", 1, 0, 0), ("c", 1, 9, 9)]
    )
    clusters = dict(
        collect_sorted_rows(cluster_ranges(landings_df).select("bee_id", "cluster_id"))
    )
    assert clusters["a"] == clusters["b"] != clusters["c"]


def test_only_shared_and_noisy_sensors_are_flagged_as_unusual(spark):
    rng, landings = random.Random(4), [("single", 1, 0, 0)]

    def add_track(bee_id: str, x: int, y: int) -> None:
        ts = 0
        for _ in range(40):
            ts += rng.randint(8, 60)
            landings.append((bee_id, ts, x + rng.randint(0, 1), y))

    for i in range(150):
        add_track(f"bee-{i}", rng.randint(0, 8), rng.randint(0, 9))
    add_track("shared", 0, 0)
    add_track("shared", 8, 9)
    landings += [
        ("chatter", i // 2, rng.choice([3, 3, rng.randint(0, 9)]), 3)
        for i in range(5000)
    ]
    scores = {
        row.bee_id: row
        for row in score_tracks(make_valid_landings(spark, landings)).collect()
    }
    assert len(scores) == 153 and scores["single"].score == 0
    assert {
        bee_id for bee_id, row in scores.items() if row.is_unusual and row.is_traveller
    } == {"shared", "chatter"}
    assert sum(row.is_unusual for row in scores.values()) == 2
