"""Tests for feed validation edge cases that randomly generated data rarely covers."""

from datetime import date

from linekeeper.plans.feed_checks import superseded_delta_rows, validate_service_delta
from linekeeper.plans.status_history import flapping_services
from tests.support.compare import to_sorted_rows
from tests.support.tables import make_report


def test_line_id_breaks_ties_in_arrival_time(spark, tables):
    received_at = "2025-01-09 06:00"
    reports = [
        make_report(1, "2025-01-05", "overtaken", 10, received_at),
        make_report(2, "2025-01-02", "overtaken", None, received_at),
        make_report(3, "2025-01-02", "in order", 10, received_at),
        make_report(4, "2025-01-05", "in order", 20, received_at),
    ]
    result = superseded_delta_rows(spark, tables(master_servicio_delta=reports))

    assert to_sorted_rows(result) == [(2, 1, 3, True)]


def test_flapping_window_spans_exactly_fourteen_days(spark, tables):
    reports = [
        make_report(
            last_day * 100 + day, f"2025-01-{day:02d}", f"until {last_day}", status
        )
        for last_day in (15, 16)
        for day, status in zip(
            (1, 2, 3, 4, last_day), (10, None, 10, None, 10), strict=True
        )
    ]
    result = flapping_services(spark, tables(master_servicio_delta=reports))

    assert to_sorted_rows(result) == [(1, 1, "A", "until 15", 4, date(2025, 1, 2), 4)]


def test_length_check_counts_characters_excluding_trailing_spaces(spark, tables):
    services = ["😀" * 12 + "   ", "x" * 12 + "\t", " " + "x" * 12, ""]
    reports = [
        make_report(n, "2025-01-01", service, 255) for n, service in enumerate(services)
    ]
    result = validate_service_delta(spark, tables(master_servicio_delta=reports))

    assert [row[1] for row in to_sorted_rows(result)] == [
        "valid",
        "too_long",
        "too_long",
        "valid",
    ]
