"""Test the time series operators against brute-force references, using small blocks to exercise block boundaries."""

import itertools
import random
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from morrowatt.functions.clock import from_epoch_hour
from morrowatt.operators.blocks import HourBlocks, explode_hours, compute_series_spans
from morrowatt.operators.gaps import find_activity_runs, find_hour_gaps
from morrowatt.operators.ranking import top_n_per_key
from morrowatt.operators.windows import with_exponential_mean, with_trailing_mean
from tests.builders import HOUR, QUARTER, at, create_df, rows, values

START = at("2025-01-01")
SERIES_SCHEMA = "meter string, hour_utc timestamp, value double"


def generate_sparse_values(count, seed, share=0.7):
    rng = random.Random(seed)
    return [
        rng.uniform(-50, 50) if rng.random() < share else None for _ in range(count)
    ]


def hourly(spark, **series):
    records = [
        (name, START + i * HOUR, value)
        for name, readings in series.items()
        for i, value in enumerate(readings)
    ]
    return create_df(spark, records, SERIES_SCHEMA)


def apply_exponential_mean(series_df, blocks, half_life, resume_from=None):
    options = {
        "half_life": half_life,
        "mean_as": "mean",
        "count_as": "n",
        "resume_from": resume_from,
    }
    return blocks.gather(
        with_exponential_mean(blocks.spread(series_df), blocks, "value", **options)
    )


def reference_exponential_mean(readings, half_life):
    total = weight = 0.0
    for reading in readings:
        if reading is not None:
            total = total * 0.5 ** (1 / half_life) + reading
            weight = weight * 0.5 ** (1 / half_life) + 1
        yield total / weight if weight else None


@pytest.mark.parametrize("size", [1, 5, 2048])
def test_resample_emits_every_hour_and_interpolates_single_hour_gaps(spark, size):
    rng = random.Random(size)
    quarters = {0: 1.0, 799: 2.0} | {
        q: v
        for q, v in enumerate(generate_sparse_values(800, 1))
        if rng.random() < 0.25
    }
    points_df = create_df(
        spark,
        [("a", START + q * QUARTER, v) for q, v in quarters.items()],
        SERIES_SCHEMA,
    )
    blocks = HourBlocks(["meter"], before=1, after=1, size=size)
    spans_df = compute_series_spans(points_df, ["meter"]).withColumn(
        "region", F.lit("north")
    )
    result_df = blocks.gather(
        blocks.resample(
            points_df, spans_df, {"mean": F.avg("value")}, interpolate=["mean"]
        )
    )

    by_hour = [
        [v for q, v in quarters.items() if q // 4 == hour and v is not None]
        for hour in range(200)
    ]
    padded_means = [
        None,
        *[fmean(readings) if readings else None for readings in by_hour],
        None,
    ]
    expected = [
        (before + after) / 2 if value is None and None not in (before, after) else value
        for before, value, after in zip(
            padded_means, padded_means[1:], padded_means[2:]
        )
    ]
    hours, regions, means = zip(*rows(result_df, "hour_utc", "region", "mean"))
    assert list(hours) == [START + hour * HOUR for hour in range(200)]
    assert set(regions) == {"north"}
    assert list(means) == pytest.approx(expected)


def test_resample_supports_single_series_without_keys(spark):
    points_df = hourly(spark, only=[10.0, None, 20.0, None, None, 50.0]).drop("meter")
    blocks = HourBlocks([], before=1, after=1)
    resampled_df = blocks.resample(
        points_df,
        compute_series_spans(points_df, []),
        {"mean": F.avg("value")},
        interpolate=["mean"],
    )
    assert values(blocks.gather(resampled_df), "mean", "hour_utc") == [
        10,
        15,
        20,
        None,
        None,
        50,
    ]


@pytest.mark.parametrize(("hours", "delay"), [(1, 0), (11, 3), (168, 48)])
def test_trailing_mean_matches_mean_of_each_window(spark, hours, delay):
    readings = generate_sparse_values(500, 2)
    readings[20] = 1e200
    blocks = HourBlocks(["meter"], before=hours + delay - 1, size=64)
    blocks_df = blocks.spread(hourly(spark, a=readings, b=[1.0] * 500))
    means_df = with_trailing_mean(
        blocks_df,
        blocks,
        "value",
        hours=hours,
        delay=delay,
        mean_as="mean",
        count_as="n",
    )

    windows = [
        readings[max(end - hours, 0) : max(end, 0)]
        for end in range(1 - delay, 501 - delay)
    ]
    windows = [[value for value in window if value is not None] for window in windows]
    _, counts, means = zip(
        *rows(blocks.gather(means_df).filter("meter = 'a'"), "hour_utc", "n", "mean")
    )
    assert list(counts) == [len(window) for window in windows]
    assert list(means) == pytest.approx(
        [fmean(window) if window else None for window in windows]
    )


def test_exponential_mean_skips_nulls_and_empty_blocks(spark):
    long_readings = (
        [None] * 40
        + generate_sparse_values(200, 3)
        + [None] * 100
        + generate_sparse_values(50, 4)
    )
    series_df = hourly(spark, short=[None, 10.0, None, 40.0], long=long_readings)
    means = rows(
        apply_exponential_mean(
            series_df, HourBlocks(["meter"], before=3, after=3, size=16), 1
        ),
        "meter",
        "hour_utc",
        "mean",
    )
    assert [mean for *_, mean in means] == pytest.approx(
        [*reference_exponential_mean(long_readings, 1), None, 10, 10, 30], abs=1e-11
    )


def test_exponential_mean_is_numerically_stable_over_fifteen_years(spark):
    num_hours = 131_000
    series_df = spark.range(num_hours).select(
        from_epoch_hour("id").alias("hour_utc"), (F.col("id") % 37.0).alias("value")
    )
    actual = values(
        apply_exponential_mean(series_df, HourBlocks([]), 48), "mean", "hour_utc"
    )
    assert actual == pytest.approx(
        list(reference_exponential_mean([hour % 37 for hour in range(num_hours)], 48)),
        abs=1e-11,
    )


def test_exponential_mean_resumes_from_saved_state(spark):
    readings = generate_sparse_values(120, 5, share=1)
    expected = list(reference_exponential_mean(readings, 48))
    state_df = create_df(
        spark, [("a", 70, expected[69])], "meter string, n long, mean double"
    )
    remaining_df = hourly(spark, a=readings).filter(
        F.col("hour_utc") >= START + 70 * HOUR
    )
    _, counts, means = zip(
        *rows(
            apply_exponential_mean(
                remaining_df, HourBlocks(["meter"], size=16), 48, state_df
            ),
            "hour_utc",
            "n",
            "mean",
        )
    )
    assert list(counts) == list(range(71, 121))
    assert list(means) == pytest.approx(expected[70:])


def test_operators_reject_incompatible_block_config(spark):
    series_df = hourly(spark, a=[1.0])
    blocks = HourBlocks(["meter"])
    with pytest.raises(ValueError, match="earlier hours"):
        with_trailing_mean(
            series_df, blocks, "value", hours=5, delay=0, mean_as="mean", count_as="n"
        )
    with pytest.raises(ValueError, match="half-lives"):
        apply_exponential_mean(series_df, blocks, half_life=1)
    with pytest.raises(ValueError, match="each side"):
        blocks.resample(
            series_df,
            compute_series_spans(series_df, ["meter"]),
            {"mean": F.avg("value")},
            interpolate=["mean"],
        )


def test_explode_hours_expands_long_and_single_hour_spans(spark):
    spans = [("long", START, START + 5000 * HOUR), ("single", START, START)]
    hours_df = explode_hours(
        create_df(
            spark, spans, "meter string, first_hour timestamp, last_hour timestamp"
        )
    )
    assert rows(hours_df, "meter", "hour_utc") == [
        ("long", START + i * HOUR) for i in range(5001)
    ] + [("single", START)]


def test_finds_hour_gaps_within_and_across_blocks(spark):
    present_hours = sorted({*random.Random(6).sample(range(5000), 4000), 20_000})
    series_df = create_df(
        spark,
        [("a", START + hour * HOUR, 1.0) for hour in present_hours * 2]
        + [("b", START, 1.0)],
        SERIES_SCHEMA,
    )
    gaps = [
        (before + 1, after - 1)
        for before, after in itertools.pairwise(present_hours)
        if after > before + 1
    ]
    expected = [
        ("a", START + first * HOUR, START + last * HOUR, last - first + 1)
        for first, last in gaps
    ]
    assert rows(find_hour_gaps(series_df, ["meter"])) == expected


def test_activity_runs_are_independent_of_event_arrival_order(spark):
    def create_events_df(hours):
        return create_df(
            spark, [("a", START + hour * HOUR, 1.0) for hour in hours], SERIES_SCHEMA
        )

    initial_runs_df = find_activity_runs(
        create_events_df([0, 12, 18.25, 40]), ["meter"], "hour_utc", 6
    )
    merged_runs_df = find_activity_runs(
        create_events_df([6, 6, 41, 3]),
        ["meter"],
        "hour_utc",
        6,
        known_runs=initial_runs_df,
    )
    expected = [
        ("a", START + first * HOUR, START + last * HOUR)
        for first, last in [(0, 12), (18.25, 18.25), (40, 41)]
    ]
    assert rows(merged_runs_df) == expected


def test_top_n_per_key_returns_ranked_rows(spark):
    top_df = top_n_per_key(
        hourly(spark, a=[1.0, 3.0, 2.0], b=[5.0]),
        ["meter"],
        [F.desc("value")],
        2,
        "place",
    )
    assert rows(top_df, "meter", "place", "value") == [
        ("a", 1, 3.0),
        ("a", 2, 2.0),
        ("b", 1, 5.0),
    ]
