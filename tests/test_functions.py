"""Column expressions: stripping, date parsing, rounding, calendar age, ratios."""

import datetime as dt
import re
import sys
from decimal import Decimal

import pytest

from fleetlens.functions import (
    WHITESPACE,
    calendar_age,
    clean_text,
    is_blank,
    line_total,
    malformed_date,
    normalize_key,
    parse_date_lenient,
    parse_date_strict,
    round_exact,
    round_scaled,
    safe_ratio,
    status_flag,
    strip,
)


def test_whitespace_set_is_pythons():
    assert len(WHITESPACE) == 29
    assert all(c.isspace() for c in WHITESPACE)
    assert "　" in WHITESPACE and "\xa0" in WHITESPACE and "\t" in WHITESPACE


def test_strip_and_normalize(spark):
    df = spark.createDataFrame(
        [(" \t\xa0em-1900-000001　 ",), ("   ",), (None,), ("A  B",)], "s string"
    )
    rows = df.select(strip("s").alias("s"), normalize_key("s").alias("k")).collect()
    assert [tuple(r) for r in rows] == [
        ("em-1900-000001", "EM-1900-000001"), ("", ""), (None, None), ("A  B", "A  B"),
    ]


def test_strip_matches_python_on_every_whitespace(spark):
    text = WHITESPACE + "x y" + WHITESPACE
    (row,) = spark.createDataFrame([(text,)], "s string").select(strip("s")).collect()
    assert row[0] == text.strip() == "x y"


def test_clean_text_fills_then_strips(spark):
    df = spark.createDataFrame([(None,), ("   ",), (" Marine ",)], "s string")
    got = [r[0] for r in df.select(clean_text("s", "Unknown")).collect()]
    assert got == ["Unknown", "", "Marine"]


def test_status_flag_missing_is_false(spark):
    df = spark.createDataFrame([("Deployed",), ("deployed",), (None,)], "s string")
    assert [r[0] for r in df.select(status_flag("s")).collect()] == [True, False, False]


def test_lenient_dates(spark):
    values = ["2024-02-30", "", "  ", None, "TBD", "23/08/2023", "2024-01-15",
              " 2024-01-15 ", "2024-01-15T10:30:00", "2024-01-15 10:30", "2024", "2024-1-5"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(parse_date_lenient("s")).collect()]
    assert got == [None, None, None, None, None, None, dt.datetime(2024, 1, 15),
                   dt.datetime(2024, 1, 15), dt.datetime(2024, 1, 15, 10, 30),
                   dt.datetime(2024, 1, 15, 10, 30), None, None]
    bad = [r[0] for r in df.select(malformed_date("s")).collect()]
    assert bad == [True, False, False, False, True, True, False, False, False, False, True, True]
    blank = [r[0] for r in df.select(is_blank("s")).collect()]
    assert blank[:4] == [False, True, True, True]


def test_strict_dates_fail_on_malformed(spark):
    ok = spark.createDataFrame([("2024-01-15",), ("",), (None,)], "s string")
    assert ok.select(parse_date_strict("s")).count() == 3
    bad = spark.createDataFrame([("2024-02-30",)], "s string")
    with pytest.raises(Exception, match="malformed"):
        bad.select(parse_date_strict("s")).collect()


def test_rounding_rules(spark):
    df = spark.createDataFrame([(2.675,), (2.665,), (1.005,), (float("inf"),), (None,), (-2.675,)], "x double")
    got = df.select(round_exact("x").alias("e"), round_scaled("x").alias("s")).collect()
    assert [r.e for r in got[:3]] == [round(2.675, 2), round(2.665, 2), round(1.005, 2)] == [2.67, 2.67, 1.0]
    assert [r.s for r in got[:2]] == [2.68, 2.66]
    assert got[3].e == float("inf") and got[4].e is None
    assert got[5].e == round(-2.675, 2)


def test_round_exact_matches_python_on_many_values(spark):
    values = [i * 0.005 + j * 1e-3 for i in range(400) for j in (0, 1)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round_exact("x")).collect()]
    assert got == [round(v, 2) for v in values]


@pytest.mark.parametrize(
    "a, b, expected",
    [
        ("2024-01-15", "2024-03-01", (0, 1, 17)),
        ("2024-03-01", "2025-03-01", (1, 0, 0)),
        ("2024-04-15", "2025-03-01", (0, 10, 16)),
        ("2024-08-20", "2025-03-01", (0, 6, 12)),
        ("2024-01-31", "2024-03-01", (0, 1, 1)),
        ("2024-03-01", "2024-01-15", (0, -1, -17)),
        ("2020-02-29", "2024-02-28", (3, 11, 28)),
    ],
)
def test_calendar_age(spark, a, b, expected):
    df = spark.createDataFrame([(dt.date.fromisoformat(a), dt.date.fromisoformat(b))], "a date, b date")
    y, m, d = calendar_age("a", "b")
    assert tuple(df.select(y, m, d).first()) == expected


def test_safe_ratio_and_line_total(spark):
    df = spark.createDataFrame([(1, 0, Decimal("2.50")), (3, 4, None), (2, -1, Decimal("1.25"))],
                               "a long, b long, p decimal(10,2)")
    got = df.select(safe_ratio("a", "b").alias("r"), line_total("a", "p").alias("t")).collect()
    assert [r.r for r in got] == [0.0, 0.75, 0.0]
    assert [r.t for r in got] == [Decimal("2.50"), None, Decimal("2.50")]
    assert df.select(line_total("a", "p")).schema[0].dataType.simpleString() == "decimal(31,2)"


def test_explicit_date_format(spark):
    df = spark.createDataFrame([("23/08/2023",), ("2023-08-23",), ("31/02/2023",), ("",)], "s string")
    got = [r[0] for r in df.select(parse_date_lenient("s", fmt="dd/MM/yyyy")).collect()]
    assert got == [dt.datetime(2023, 8, 23), None, None, None]
    bad = [r[0] for r in df.select(malformed_date("s", fmt="dd/MM/yyyy")).collect()]
    assert bad == [False, True, True, False]


def test_white_space_ranges_hold_exactly_the_white_space():
    from fleetlens.functions.text import WHITESPACE, WHITESPACE_RANGES

    assert "".join(c for c in map(chr, range(sys.maxunicode + 1)) if re.match(f"[{WHITESPACE_RANGES}]", c)) == WHITESPACE
