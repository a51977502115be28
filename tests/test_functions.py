"""Unit tests for column expressions using hand-picked inputs."""

from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import arrays_overlap, lit, split, struct

from linekeeper.functions import paths, phones, shares, times, values


@pytest.fixture
def check(strained):
    """Return a helper asserting that an expression maps each key of ``cases`` to its value."""

    def assert_expression(expression, cases, data_type="string"):
        results = strained.range(1).select(
            *(expression(lit(case).cast(data_type)) for case in cases)
        )
        assert dict(zip(cases, results.first(), strict=True)) == cases

    return assert_expression


def test_record_number_trims_spaces_and_strips_one_prefix(check):
    check(
        phones.record_number,
        {
            None: None,
            "   ": "",
            "0": "",
            " # ": "",
            "  912345678  ": "912345678",
            "0912345678": "912345678",
            "#912345678  ": "912345678",
            "00912": "0912",
            "0#912": "#912",
            "0 912": " 912",
            "\t0912 ": "\t0912",
            "0" + "1" * 20: "1" * 15,
            "0" + "😀" * 20: "😀" * 15,
            "01234567890123  9": "1234567890123",
            "1" * 20: "1" * 20,
        },
    )


def test_number_shape_masks_only_ascii(check):
    check(phones.number_shape, {"+51 (1) x-Z": "+99 (9) A-A", "ñ٣\t": "ñ٣\t", "": ""})


def test_numbers_one_edit_apart_share_a_deletion_signature(check):
    signatures = phones.deletion_signatures(lit("9123456"))
    typos = dict.fromkeys(["912356", "9123X56", "91234567", "x9123456", "123456"], True)
    check(
        lambda c: arrays_overlap(phones.deletion_signatures(c), signatures),
        typos | {"9988776": False},
    )


def test_previous_business_day_skips_weekend_only_from_monday(check):
    monday = date(2025, 1, 6)
    gaps = {monday + timedelta(offset): 1 if offset else 3 for offset in range(7)}
    check(
        times.previous_business_day,
        {d: d - timedelta(gap) for d, gap in gaps.items()},
        "date",
    )


def test_last_run_reporting_a_day(check):
    thursday, friday, saturday, sunday, monday = (
        date(2025, 1, day) for day in range(2, 7)
    )
    cases = {
        thursday: friday,
        friday: monday,
        saturday: sunday,
        sunday: None,
        None: None,
    }
    check(times.last_run_reporting, cases, "date")


def test_time_formats_use_12_hour_clock_and_truncate_fractional_seconds(check):
    cases = {
        "2025-01-06 00:00:00": ("12:00:00 AM", "12:00:00:000"),
        "2025-01-06 12:00:59.999999": ("12:00:59 PM", "12:00:59:999"),
        "2025-01-06 13:05:09.0429": ("01:05:09 PM", "01:05:09:042"),
        None: (None, None),
    }
    check(
        lambda c: struct(times.format_summary_time(c), times.format_log_time(c)),
        cases,
        "timestamp_ntz",
    )


def test_local_times_ignore_dst_in_session_time_zone(check):
    santiago_dst_gap_time = "2024-09-08 00:30:15.25"
    evening_before = lit("2024-09-07 23:00:00").cast("timestamp_ntz")

    def apply_time_functions(timestamp):
        return struct(
            times.format_summary_time(timestamp),
            times.truncate_to_hour(timestamp).cast("string"),
            times.truncate_to_second(timestamp).cast("string"),
            times.seconds_between(evening_before, timestamp),
        )

    expected = (
        "12:30:15 AM",
        "2024-09-08 00:00:00",
        "2024-09-08 00:30:15",
        Decimal("5415.25"),
    )
    check(apply_time_functions, {santiago_dst_gap_time: expected}, "timestamp_ntz")


def test_proration_rounds_without_precision_loss(check):
    def prorate_floor_and_half_even(text):
        amount, numerator, denominator = (
            split(text, " ")[i].cast("bigint") for i in range(3)
        )
        return struct(
            shares.prorate_floor(amount, numerator, denominator),
            shares.prorate_half_even(amount, numerator, denominator),
        )

    check(
        prorate_floor_and_half_even,
        {
            "5 1 2": (2, 2),
            "7 1 2": (3, 4),
            "-5 1 2": (-3, -2),
            "-7 1 2": (-4, -4),
            "10 2 3": (6, 7),
            "5 4000000000000000001 8000000000000000000": (2, 3),
            "5 0 0": (None, None),
        },
    )


def test_settings_are_parsed_strictly(check):
    int_cases = {
        " +07\n": 7,
        "-2147483648": -(2**31),
        "2147483648": None,
        "3e5": None,
        "": None,
    }
    check(values.parse_int, {**int_cases, "1.0": None, "1\u0085": None, "\x0b1": None})
    check(
        values.parse_flag,
        {"TRUE": True, "\tfalse ": False, "1": None, "t": None, "falſe": None},
    )
    check(
        values.list_items, {" a,\t,b c\r\n,,a": ["a", "b c", "a"], "": [], None: None}
    )


def test_paths(check):
    check(paths.base_name, {"/a/b.zip": "b.zip", "b": "b", "a/": ""})
    check(paths.folder_of, {"/a/b.zip": "/a/", "b": "", "a/": "a/"})
    check(paths.payload_member, {"/a.zip/b.zip.zip": "b.zip.txt"})
    check(
        lambda c: paths.join_path(c, lit("x")), {"a": "a/x", "a//": "a//x", None: None}
    )
    check(
        lambda c: paths.fill_date_placeholders(c, lit(date(2025, 6, 5))),
        {"A$$$_$$$$": "A0506_0506$"},
    )
    check(
        paths.file_kind, {"MASTER_SERVICIO_TRAN_DEUDA": "debt", "master_servicio": None}
    )
