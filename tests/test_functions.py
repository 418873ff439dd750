from datetime import UTC, date, datetime, timedelta
from zoneinfo import ZoneInfo

import pytest

from marketlens.functions import business, calendar, results
from marketlens.functions.expressions import (
    sql_literal,
    money_total,
    safe_divide,
    relative_change,
)
from marketlens.period import Period
from marketlens.session import create_literal_df
from tests.builders import to_money, parse_timestamp


def evaluate_column(spark, column, values, data_type="string"):
    df = create_literal_df(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(column).collect()]


def test_zip_prefixes_are_five_characters(spark):
    actual = evaluate_column(
        spark, business.pad_zip("x"), [1037, None, 12345678, 0], "int"
    )
    assert actual == ["01037", None, "12345", "00000"]


def test_state_to_region_requires_exact_state_code(spark):
    actual = evaluate_column(
        spark,
        business.state_to_region("x"),
        ["SP", "RS", "SE", "MS", "TO", "sp", " SP", None],
    )
    assert actual == [
        "Southeast",
        "South",
        "Northeast",
        "Central-West",
        "North",
        *["Unknown"] * 3,
    ]


def test_is_completed_returns_null_for_null_status(spark):
    actual = evaluate_column(
        spark, business.is_completed("x"), ["invoiced", "created", "Delivered", None]
    )
    assert actual == [True, False, False, None]


def test_surrogate_key_depends_on_null_position(spark):
    [key] = evaluate_column(spark, business.surrogate_key("x", "1"), ["o1"])
    assert key == "d6deb0c4ae1b1259b4e11dd05bf8d397"
    null_last = evaluate_column(spark, business.surrogate_key("x", "NULL"), ["a"])
    assert null_last != evaluate_column(
        spark, business.surrogate_key("NULL", "x"), ["a"]
    )


@pytest.mark.parametrize("session_zone", ["UTC", "America/Sao_Paulo", "Europe/Berlin"])
def test_local_time_handles_dst_in_any_session_time_zone(spark, settings, session_zone):
    settings({"spark.sql.session.timeZone": session_zone})
    start = datetime(2016, 12, 31, 23, 59, 59, 999_999)
    timestamps = [
        start + timedelta(hours=n, microseconds=n % 2) for n in range(24 * 430)
    ]
    local_zone = ZoneInfo("America/Sao_Paulo")
    expected = [
        ts.replace(tzinfo=UTC).astimezone(local_zone).replace(tzinfo=None)
        for ts in timestamps
    ]
    assert (
        evaluate_column(spark, calendar.to_local_time("x"), timestamps, "timestamp_ntz")
        == expected
    )
    local_dates = evaluate_column(
        spark, calendar.to_local_date("x"), timestamps, "timestamp_ntz"
    )
    assert local_dates == [ts.date() for ts in expected]


def test_elapsed_days_ignores_session_time_zone_dst(spark, settings):
    settings({"spark.sql.session.timeZone": "America/Sao_Paulo"})
    elapsed = calendar.elapsed_days("x", "TIMESTAMP_NTZ'2017-10-16 12:30'")
    starts = [
        parse_timestamp("2017-10-14 12:30"),
        parse_timestamp("2017-10-15 00:30"),
        parse_timestamp("2017-10-17 00:30"),
        None,
    ]
    assert evaluate_column(spark, elapsed, starts, "timestamp_ntz") == [
        2.0,
        1.5,
        -0.5,
        None,
    ]


@pytest.mark.parametrize(
    ("grain", "label"), [("month", "2017-11"), ("quarter", "2017-Q4"), ("year", "2017")]
)
def test_period_labels(spark, grain, label):
    dates = [date(2017, 11, 24), None]
    assert evaluate_column(spark, calendar.period_label("x", grain), dates, "date") == [
        label,
        "all",
    ]


def test_periods_are_half_open():
    assert Period.quarter(2017, 4) == Period(date(2017, 10, 1), date(2018, 1, 1))
    assert Period.months(2017, 12, 14).end == date(2019, 2, 1)
    with pytest.raises(ValueError):
        Period(date(2017, 1, 1), date(2017, 1, 1))


def test_division_by_zero_is_null_and_all_null_total_is_zero(spark):
    assert evaluate_column(spark, safe_divide("1", "x"), [4, 0, None], "int") == [
        0.25,
        None,
        None,
    ]
    assert evaluate_column(spark, relative_change("30", "x"), [10, 0], "int") == [
        2.0,
        None,
    ]
    assert evaluate_column(spark, money_total("x"), [None], "int") == [to_money(0)]


def test_sql_literal_escapes_quotes_and_backslashes(spark):
    text = "it's a \\d 'quote'\nand a line"
    assert spark.sql(f"SELECT {sql_literal(text)}").first()[0] == text


def test_result_row_count_requires_json_array_of_flat_objects(spark):
    # Synthetic test data; the malformed JSON is intentional.
    expected_counts = {
        "[]": 0,
        " [ {} ,\n{} ]\r\n": 2,
        '[{"a": -1.5e3, "b": "x\\"]}", "c": null, "d": true}]': 1,
        '[{"a": "{\\"b\\": 1}"}]': 1,
        '[{"a": {"b": 1}}]': None,
        '[{"a": [1]}]': None,
        '{"a": 1}': None,
        "[1, 2]": None,
        "[null]": None,
        '[{"a": 1}, 2]': None,
        '[{"a": 1}] and so on': None,
        '[{"a": 1},]': None,
        '[{"a": 01}]': None,
        '[{"a": NaN}]': None,
        "[{'a': 1}]": None,
        '[{"a": 1}': None,
        "": None,
        None: None,
    }
    assert evaluate_column(
        spark, results.result_row_count("x"), expected_counts
    ) == list(expected_counts.values())


def test_result_row_count_fully_validates_large_json(spark):
    large_object = '{"text": "' + "\\n é" * 200_000 + '"}'
    payload = "[" + ", ".join([large_object] + ['{"n": 1}'] * 100_000) + "]"
    assert evaluate_column(
        spark, results.result_row_count("x"), [payload, payload[:-1]]
    ) == [100_001, None]
