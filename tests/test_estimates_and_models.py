"""Tests for the error bounds of approximate aggregates and model quality on held-out dates."""

import math
import statistics
from collections import Counter, defaultdict
from datetime import timedelta

import pandas as pd
import pytest

from tests.brute_force.stations import count_routes
from tests.brute_force.values import to_time
from tests.support import assert_same_rows, run_sql, read_table_rows, write_tables
from wharfline.plans import drives, rides, stations
from wharfline.sources.tables import column_types


@pytest.fixture(params=["large", "awkward", "empty"])
def data_dir(request):
    """Override the shared fixture to include a dataset large enough to make sketches inexact."""
    return request.getfixturevalue(f"{request.param}_dir")


def timed_rides(data_dir):
    """Yield (ride, start time, duration in seconds) for rides with valid start and end times."""
    for ride in read_table_rows(data_dir, "rides"):
        start = to_time(ride["started_at"])
        end = to_time(ride["ended_at"])
        if start and end:
            yield ride, start, int((end - start).total_seconds())


def root_mean_square(errors):
    return math.sqrt(statistics.fmean(error**2 for error in errors))


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    columns, (non_null_counts,) = run_sql(
        data_dir, "SELECT count(COLUMNS(*)) FROM rides"
    )
    _, (exact_distinct,) = run_sql(
        data_dir, "SELECT count(DISTINCT COLUMNS(*)) FROM rides"
    )
    actual = rides.approx_ride_distinct_counts(spark, data_dir).collect()
    assert [row[:2] for row in actual] == list(zip(columns, non_null_counts))
    assert [row.approx_distinct for row in actual] == pytest.approx(
        exact_distinct, rel=0.05, abs=2
    )


def test_percentiles_are_observed_durations_within_rank_error(spark, data_dir):
    groups = defaultdict(list)
    for ride, _, seconds in timed_rides(data_dir):
        groups[ride["start_station_id"]].append(seconds)
    actual = rides.approx_duration_percentiles(spark, data_dir).collect()
    assert_same_rows(
        (row[:2] for row in actual), ((k, len(v)) for k, v in groups.items())
    )
    for station, count, *estimates in actual:
        durations = sorted(groups[station])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            assert (
                estimate
                in durations[min_rank - 1 : math.ceil((quantile + 0.005) * count)]
            )


def assert_frequent_routes(spark, data_dir):
    counts = count_routes(data_dir)
    total = counts.total()
    rows = stations.approx_frequent_routes(spark, data_dir).collect()
    assert {row[:2] for row in rows} >= {
        route for route, n in counts.items() if n >= total / 1000
    }
    for *route, estimate, reported_total in rows:
        assert reported_total == total
        assert counts[tuple(route)] >= total / 2000
        assert abs(estimate - counts[tuple(route)]) <= total / 2000


def test_finds_all_frequent_routes(spark, data_dir):
    assert_frequent_routes(spark, data_dir)


def test_finds_route_at_frequency_threshold_across_multiple_files(spark, tmp_path):
    for part in range(4):
        ends = [f"{part}-{i}" for i in range(29_970)] + ["busy"] * 30
        write_tables(
            tmp_path,
            rides=[{"start_station_id": "", "end_station_id": e} for e in ends],
        )
    assert_frequent_routes(spark, str(tmp_path))


def test_risk_model_scores_every_held_out_drive_day(spark, data_dir):
    _, held_out = run_sql(
        data_dir,
        """SELECT serial_number, report_date, bool_or(failure IS NOT DISTINCT FROM 1)
           FROM drive_stats WHERE serial_number IS NOT NULL GROUP BY 1, 2
           QUALIFY report_date > max(report_date) OVER () - 5""",
    )
    scored = drives.drive_failure_risk_model(spark, data_dir).collect()
    assert_same_rows((row[:3] for row in scored), held_out)
    assert all(0 <= row.risk <= 1 for row in scored)


def test_risk_model_meets_auc_threshold(spark, large_dir):
    scored = pd.DataFrame(
        drives.drive_failure_risk_model(spark, large_dir).toArrow().to_pydict()
    )
    num_failed = scored.failed.sum()
    num_healthy = (~scored.failed).sum()
    u_statistic = (
        scored.risk.rank()[scored.failed].sum() - num_failed * (num_failed + 1) / 2
    )
    assert u_statistic / (num_failed * num_healthy) >= 0.8


def test_risk_model_has_no_label_leakage(spark, sample_dir, tmp_path):
    before = drives.drive_failure_risk_model(spark, sample_dir).drop("failed").collect()
    held_out = {row.report_date for row in before}
    reports = read_table_rows(sample_dir, "drive_stats")
    modified = [
        row | {"failure": 1} if row["report_date"] in held_out else row
        for row in reports
    ]
    after = drives.drive_failure_risk_model(
        spark, write_tables(tmp_path, drive_stats=modified)
    )
    assert_same_rows(after.drop("failed"), before)


def test_duration_model_scores_every_held_out_ride(spark, data_dir):
    coordinate_cols = [
        name for name, dtype in column_types("rides").items() if dtype == "double"
    ]
    valid_rides = [
        (ride["ride_id"], start, seconds)
        for ride, start, seconds in timed_rides(data_dir)
        if 1 <= seconds <= 86400
        and all(ride[name] is not None for name in coordinate_cols)
    ]
    max_date = max((start.date() for _, start, _ in valid_rides), default=None)
    predicted = rides.ride_duration_model(spark, data_dir).collect()
    held_out = [ride for ride in valid_rides if (max_date - ride[1].date()).days < 28]
    assert_same_rows((row[:3] for row in predicted), held_out)
    assert all(0 < row.predicted_seconds < math.inf for row in predicted)


def test_duration_model_outperforms_median_baseline(spark, large_dir):
    predicted = rides.ride_duration_model(spark, large_dir).collect()
    cutoff = min(row.started_at for row in predicted)
    train_durations = (
        seconds for _, start, seconds in timed_rides(large_dir) if start < cutoff
    )
    baseline = statistics.median(
        seconds for seconds in train_durations if 1 <= seconds <= 86400
    )
    error = statistics.median(
        abs(r.duration_seconds - r.predicted_seconds) for r in predicted
    )
    assert error <= 0.75 * statistics.median(
        abs(r.duration_seconds - baseline) for r in predicted
    )


def test_duration_model_has_no_label_leakage(spark, sample_dir, tmp_path):
    before = (
        rides.ride_duration_model(spark, sample_dir).drop("duration_seconds").collect()
    )
    cutoff = min(row.started_at for row in before)
    modified = []
    for ride, start, seconds in timed_rides(sample_dir):
        held_out = start >= cutoff and 1 <= seconds <= 86400
        modified.append(
            ride | {"ended_at": str(start + timedelta(hours=9))} if held_out else ride
        )
    after = rides.ride_duration_model(spark, write_tables(tmp_path, rides=modified))
    assert_same_rows(after.drop("duration_seconds"), before)


@pytest.mark.parametrize("earlier_rides", [0, 1, 2])
def test_duration_model_handles_minimal_training_data(spark, tmp_path, earlier_rides):
    def make_ride(day):
        times = {"started_at": f"{day} 10:00:00", "ended_at": f"{day} 10:00:01"}
        return {
            "start_lat": 42.0,
            "start_lng": -68.0,
            "end_lat": 42.1,
            "end_lng": -68.0,
            **times,
        }

    history = [make_ride("2023-01-01")] * earlier_rides
    data_dir = write_tables(tmp_path, rides=[*history, make_ride("2023-06-01")])
    (row,) = rides.ride_duration_model(spark, data_dir).collect()
    assert 0 < row.predicted_seconds < math.inf


def count_rides_by_station_day(data_dir):
    rows = read_table_rows(data_dir, "rides")
    starts = ((row["start_station_id"], to_time(row["started_at"])) for row in rows)
    return Counter(
        (key, start.date()) for key, start in starts if key is not None and start
    )


def test_forecast_covers_every_known_station_and_day(spark, data_dir):
    counts = count_rides_by_station_day(data_dir)
    days = [
        max(day for _, day in counts) - timedelta(20 - n) for n in range(21) if counts
    ]
    expected = [
        (station, day, counts[station, day], counts[station, days[i % 7]])
        for station in {station for station, day in counts if day < days[7]}
        for i, day in enumerate(days[7:])
    ]
    actual = stations.station_demand_forecast(spark, data_dir).collect()
    assert_same_rows((row[:4] for row in actual), expected)
    assert all(0 <= row.forecast < math.inf for row in actual)


def test_forecast_outperforms_seasonal_naive_baseline(spark, large_dir):
    forecasts = stations.station_demand_forecast(spark, large_dir).collect()
    naive_rmse = root_mean_square(row.naive - row.rides for row in forecasts)
    assert root_mean_square(row.forecast - row.rides for row in forecasts) < naive_rmse


def test_forecast_has_no_label_leakage(spark, sample_dir, tmp_path):
    before = stations.station_demand_forecast(spark, sample_dir).drop("rides").collect()
    ride = {
        "start_station_id": before[0][0],
        "started_at": f"{before[0].date} 10:00:00",
    }
    modified_dir = write_tables(
        tmp_path, rides=read_table_rows(sample_dir, "rides") + [ride] * 500
    )
    assert_same_rows(
        stations.station_demand_forecast(spark, modified_dir).drop("rides"), before
    )
