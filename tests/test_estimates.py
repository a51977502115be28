"""Tests that approximate aggregations stay within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, datetime, time, timedelta
from math import ceil

import pytest
from pyspark.sql.functions import col, concat, lit, when

from linekeeper.plans import estimates
from tests.support.compare import to_sorted_rows
from tests.support.tables import read_table


def approx_count(exact):
    return pytest.approx(exact, rel=0.05, abs=2) if exact else 0


def test_distinct_phones_and_clients(spark, data_dir):
    groups = defaultdict(list)
    for service in read_table(data_dir, "master_servicio"):
        groups[service.cod_sistema, service.cod_estado].append(service)

    result = to_sorted_rows(estimates.approx_distinct_phones(spark, data_dir))

    assert {row[:2]: row[2:] for row in result} == {
        group_key: (
            len(services),
            approx_count(
                len(
                    {(service.telefono or "").rstrip(" ") for service in services}
                    - {""}
                )
            ),
            approx_count(len({service.cod_cliente for service in services})),
        )
        for group_key, services in groups.items()
    }


def test_distinct_clients_over_date_ranges(spark, data_dir, out_dir):
    clients_by_day = defaultdict(list)
    for row in read_table(data_dir, "master_servicio_delta"):
        if None not in (client := (row.cod_sistema, row.cod_cliente)):
            clients_by_day[row.file_date].append(client)

    def count_clients(start, end):
        return approx_count(
            len(
                {
                    c
                    for day in clients_by_day
                    if start <= day <= end
                    for c in clients_by_day[day]
                }
            )
        )

    def get_window_counts(day):
        return (
            count_clients(start, day) for start in (day, day - timedelta(6), date.min)
        )

    result = to_sorted_rows(estimates.approx_reported_clients(spark, data_dir, out_dir))

    assert result == [
        (day, len(clients_by_day[day]), *get_window_counts(day))
        for day in sorted(clients_by_day)
    ]
    holiday_range = date(2024, 12, 24), date(2025, 1, 1)
    assert estimates.estimate_distinct_clients(
        spark, out_dir, *holiday_range
    ) == count_clients(*holiday_range)


def test_delivery_lag(spark, data_dir):
    lags_by_system = defaultdict(list)
    for row in read_table(data_dir, "master_servicio_delta"):
        lag = row.received_at - datetime.combine(row.file_date, time())
        lags_by_system[row.cod_sistema].append(lag // timedelta(seconds=1))

    result = to_sorted_rows(estimates.approx_delivery_lag(spark, data_dir))

    assert len(result) == len(lags_by_system)
    for system, n_rows, *quantiles, max_lag in result:
        lags = sorted(lags_by_system[system])
        assert (n_rows, max_lag) == (len(lags), lags[-1])
        for probability, lag in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert lag in lags
            assert bisect_left(lags, lag) / n_rows <= probability + 0.005
            assert bisect_right(lags, lag) / n_rows >= probability - 0.005


def assert_frequent_phones(result, phones):
    counts = Counter(phones)
    n_total = counts.total()
    stats_by_phone = {
        phone: (estimate, total) for phone, estimate, total in to_sorted_rows(result)
    }
    assert {
        phone for phone, n in counts.items() if n > n_total / 1000
    } <= stats_by_phone.keys()
    for phone, stats in stats_by_phone.items():
        assert counts[phone] >= n_total / 2000
        assert stats == (
            pytest.approx(counts[phone], abs=ceil(n_total / 2000)),
            n_total,
        )


def test_frequent_phones(spark, data_dir):
    services = read_table(data_dir, "master_servicio")
    phones = (
        service.telefono.rstrip(" ")
        for service in services
        if service.telefono is not None
    )

    assert_frequent_phones(estimates.approx_frequent_phones(spark, data_dir), phones)


def test_frequent_phones_near_both_thresholds_with_long_tail(spark):
    permuted_id = col("id") * 7919 % 1_000_000
    phone = (
        when(permuted_id < 100_100, concat(lit("common"), permuted_id % 100))
        .when(permuted_id < 150_000, concat(lit("scarce"), permuted_id % 100))
        .otherwise(permuted_id.cast("string"))
    )
    services_df = spark.range(1_000_000, numPartitions=16).select(
        phone.alias("telefono")
    )

    result = estimates.approx_frequent_phones(spark, {"master_servicio": services_df})

    assert_frequent_phones(result, services_df.toArrow()["telefono"].to_pylist())
