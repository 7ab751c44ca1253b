from datetime import datetime, timedelta, timezone
from decimal import Decimal

from tests.support import index_by_key, records
from trapline.functions.expressions import with_columns, create_literal_df, moment
from trapline.functions.money import payout, rounded_percent
from trapline.functions.names import (
    distance_class,
    extract_distance_metres,
    parse_listed_runners,
)
from trapline.functions.times import (
    floor_time,
    parse_timestamp,
    format_session_id,
    parse_session_start,
    format_timestamp,
)
from trapline.operators.markets import with_grade
from trapline.sources.schemas import MARKET_CATALOGUE


def evaluate_expression(spark, expr, data_type: str, values) -> dict:
    return index_by_key(
        with_columns(
            create_literal_df(spark, [[value] for value in values], {"x": data_type}),
            y=expr,
        ),
        "x",
        "y",
    )


def test_parse_timestamp_accepts_only_supported_formats(spark):
    expected = {
        "2024-01-15T19:30:00.000Z": datetime(2024, 1, 15, 19, 30),
        "2025-03-09T02:30:00+00:00": datetime(2025, 3, 9, 2, 30),
        "2024-02-29T23:59:59.000001": datetime(2024, 2, 29, 23, 59, 59, 1),
        **dict.fromkeys(
            [
                "",
                "TBC",
                None,
                "2025-11-31T10:00:00Z",
                "2025-01-01",
                "2025-01-01 10:00:00",
            ]
        ),
        **dict.fromkeys(
            [
                "2025-01-01T10:00:00+01:00",
                "2025-01-01T10:00:60",
                "2025-01-01T10:00:00.1234567",
            ]
        ),
        **dict.fromkeys(
            ["2025-01-01T10:00:00Z\n", " 2025-01-01T10:00:00", "0000-01-01T00:00:00"]
        ),
    }
    assert (
        evaluate_expression(spark, parse_timestamp("x"), "string", expected) == expected
    )


def test_timestamps_round_trip_through_strings_and_session_ids(spark):
    timestamps = [datetime(2025, 3, 9, 2, 30), datetime(2025, 11, 2, 1, 30, 5, 250)]
    assert (
        list(
            evaluate_expression(
                spark,
                parse_timestamp(format_timestamp("x")),
                "timestamp_ntz",
                timestamps,
            ).values()
        )
        == timestamps
    )
    assert list(
        evaluate_expression(
            spark, format_session_id("x"), "timestamp_ntz", timestamps
        ).values()
    ) == ["20250309_023000", "20251102_013005"]
    expected_starts = {
        "20250309_023000": timestamps[0],
        "20250230_000000": None,
        "2025-03-09T02:30:00": None,
        "run": None,
    }
    assert (
        evaluate_expression(spark, parse_session_start("x"), "string", expected_starts)
        == expected_starts
    )


def test_floor_time_uses_half_open_intervals(spark):
    expected = {
        datetime(2025, 3, 9, 2, 30): datetime(2025, 3, 9, 2, 30),
        datetime(2025, 3, 9, 2, 44, 59, 999999): datetime(2025, 3, 9, 2, 30),
        datetime(1969, 12, 31, 23, 50): datetime(1969, 12, 31, 23, 45),
    }
    assert (
        evaluate_expression(spark, floor_time("x", 15), "timestamp_ntz", expected)
        == expected
    )


def test_timezone_aware_datetime_is_converted_to_utc(spark):
    noon_at_plus_two = datetime(2025, 6, 1, 12, tzinfo=timezone(timedelta(hours=2)))
    assert evaluate_expression(spark, moment(noon_at_plus_two), "int", [0]) == {
        0: datetime(2025, 6, 1, 10)
    }


MARKET_NAME_CASES = [
    ("A6 450m", "Testford 27th Nov", "A6", 450),
    ("Gr5/6 515m", "X", "Gr5/6", 515),
    ("Gr5 515m", "X", "Grade5", 515),
    ("Grade 5 400m", "X", "Grade5", 400),
    ("Grade 5/6 400m", "X", "Gr5/6", 400),
    ("R3 480m", "Testford 27th Nov", "Novice", 480),
    ("R4 480m", "Testford 27th Dec", "Unknown", 480),
    ("d3 400m", "X", "D3", 400),
    ("OR3 500m", "X", "OR3", 500),
    ("or 500m", "X", "or", 500),
    ("HC 277m", "X", "HC", 277),
    ("A11 480m", "X", "A11", 480),
    ("A123 480m", "X", "Unknown", 480),
    ("G4 480m", "X", "Unknown", 480),
    ("G6 480m", "X", "G6", 480),
    ("C1 juv", "X", "Juvenile", 450),
    ("P2 M3 C1 480M", "X", "C1", 450),
    ("P2 m3 480 m", "X", "M3", 450),
    ("p2 99999999999m 480m", "X", "P2", 450),
    ("Heat 1 A5 480m", "X", "Heat", 480),
    ("Trophy Maiden D4", "X", "Mdn", 450),
    ("480m", "Restricted Stakes", "Rest", 480),
    ("Hurdle 460m H2", "HT final", "Heat", 460),
    ("éA6 A7é _A8", None, "Unknown", 450),
    (None, "A3/A7", "A3", 450),
]


def test_extracts_grade_and_distance(spark):
    names_df = create_literal_df(
        spark, MARKET_NAME_CASES, dict(market_name="string", event_name="string")
    )
    parsed_df = with_columns(
        with_grade(names_df), distance=extract_distance_metres("market_name")
    )
    assert index_by_key(parsed_df, "market_name", "race_grade", "distance") == {
        name: (g, d) for name, _, g, d in MARKET_NAME_CASES
    }


def test_november_is_not_parsed_as_novice_when_month_matching_is_disabled(spark):
    events = [("R1", "Testford 27th Nov"), ("R2", "Nov Stakes 3rd Nov")]
    graded_df = with_grade(
        create_literal_df(
            spark, events, dict(market_name="string", event_name="string")
        ),
        False,
    )
    assert index_by_key(graded_df, "market_name", "race_grade", "grade_source") == {
        "R1": ("Unknown", "none"),
        "R2": ("Novice", "event"),
    }


def test_distance_classes(spark):
    expected = {
        299: "sprint",
        300: "standard",
        499: "standard",
        500: "middle",
        650: "stay",
        None: None,
    }
    assert evaluate_expression(spark, distance_class("x"), "int", expected) == expected


def test_trap_metadata_takes_precedence_over_runner_name(spark):
    cases = [
        ("3. Fast Dog", {}, ("Fast Dog", 3, "name")),
        (
            "3. Fast Dog",
            {"CLOTH_NUMBER": "4", "STALL_DRAW": "2"},
            ("3. Fast Dog", 4, "metadata"),
        ),
        (
            "3. Fast Dog",
            {"CLOTH_NUMBER": "", "STALL_DRAW": "02"},
            ("3. Fast Dog", 2, "metadata"),
        ),
        (
            "3. Fast Dog",
            {"CLOTH_NUMBER": "4R", "STALL_DRAW": "2"},
            ("3. Fast Dog", None, "metadata"),
        ),
        ("Fast Dog", {"CLOTH_NUMBER": "0"}, ("Fast Dog", 0, "metadata")),
        ("0.Fast Dog", None, ("Fast Dog", None, "name")),
        ("1.  2. Dog", None, ("2. Dog", 1, "name")),
        ("3 Fast Dog", None, ("3 Fast Dog", None, "none")),
        ("3. ", None, ("3. ", None, "none")),
        (None, {"CLOTH_NUMBER": None}, (None, None, "none")),
    ]
    runners = [
        dict(selection_id=1, runner_name=name, metadata=metadata)
        for name, metadata, _ in cases
    ]
    parsed_df = MARKET_CATALOGUE.of(spark, [{"runners": runners}]).selectExpr(
        f"inline({parse_listed_runners('runners')})"
    )
    assert index_by_key(parsed_df, "pos", "runner_name", "trap", "trap_source") == dict(
        enumerate(case[2] for case in cases)
    )


def test_percentages_round_half_away_from_zero(spark):
    cases = {
        (187, 40): "467.5",
        (86, 30): "286.7",
        (77, 40): "192.5",
        (1, 16): "6.3",
        (-1, 16): "-6.3",
        (5, 0): None,
    }
    amounts_df = create_literal_df(spark, list(cases), dict(profit="int", staked="int"))
    actual = records(
        with_columns(
            amounts_df, pct=rounded_percent("profit", "staked", "decimal(18,1)")
        )
    )
    assert {
        (row["profit"], row["staked"]): row["pct"] and str(row["pct"]) for row in actual
    } == cases


def test_payout_uses_decimal_arithmetic_for_double_typed_prices(spark):
    actual = evaluate_expression(
        spark, payout("true", "5", "x"), "double", [10.125, 10.001, None]
    )
    assert actual == {10.125: Decimal("50.63"), 10.001: Decimal("50.01"), None: None}
