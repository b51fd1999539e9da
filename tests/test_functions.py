"""Column helpers against hand-worked cases and Python's own string rules."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tarmac.functions.clock import clock_hour, fix_midnight, time_block, time_bucket
from tarmac.functions.delay import delay_group, delay_indicator, distance_group, signed_delay
from tarmac.functions.parse import flag_from_text, parse_flight_date
from tarmac.functions.text import standardize_city, standardize_code, strip_whitespace
from tarmac.operators.normalization import repaired_flag


def one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_flight_date_parsing(spark):
    cases = {
        "1/5/2024 12:00:00 AM": datetime(2024, 1, 5),
        "01/05/2024 12:00:00 AM": datetime(2024, 1, 5),
        "12/31/2023 12:00:00 AM": datetime(2023, 12, 31),
        "1/5/2024 1:30:15 PM": datetime(2024, 1, 5, 13, 30, 15),
        "1/5/2024 12:00:00 PM": datetime(2024, 1, 5, 12, 0),
        "2/29/2024 12:00:00 AM": datetime(2024, 2, 29),
        "2/30/2024 12:00:00 AM": None,
        "2024-03-05": None,
        "3/5/24 12:00:00 AM": None,
        "3/5/2024": None,
        "3/5/2024 12:00:00 AM trailing": None,
        "not reported": None,
        "13/5/2024 12:00:00 AM": None,
        "1/5/2024 13:00:00 PM": None,
        "1/5/2024 0:00:00 AM": None,
        " 1/5/2024 12:00:00 AM": None,
        None: None,
    }
    got = one_col(spark, list(cases), parse_flight_date)
    assert dict(zip(cases, got)) == cases


def test_flags_from_text(spark):
    cases = {"1.00": 1, "0.00": 0, None: 0, "x": 0, "0.7": 0, "1.9": 1, "2": 2, "1": 1, "-0.5": 0, "1d": 0, " 1": 0}
    assert dict(zip(cases, one_col(spark, list(cases), flag_from_text))) == cases


WHITESPACE_SAMPLES = ["\ttx\t", " AA ", "  ", "", "x　", "\x1cq\x1f", "a b", " nan "]


def test_strip_matches_python(spark):
    got = one_col(spark, WHITESPACE_SAMPLES, strip_whitespace)
    assert got == [s.strip() for s in WHITESPACE_SAMPLES]


def test_codes_and_sentinels(spark):
    cases = {" nan ": None, "NAN": None, " NaN": "NAN", "nAn": "NAN", "\ttx\t": "TX", "   ": "", None: None, "b ": "B"}
    assert dict(zip(cases, one_col(spark, list(cases), standardize_code))) == cases


CITY_SAMPLES = [
    "dallas/fort worth, TX",
    "coeur d'alene, ID",
    "McAllen, TX",
    "st. louis, MO",
    "winston-salem, NC",
    "ÉCOLE  élan, qc",
    "1st town, ak",
    "o'HARE-int'l",
]


def test_title_case_matches_python_title(spark):
    got = one_col(spark, CITY_SAMPLES, standardize_city)
    assert got == [s.strip().title() for s in CITY_SAMPLES]
    assert one_col(spark, ["fell's bay, qx", " nan ", None], standardize_city) == ["Fell'S Bay, Qx", None, None]


def test_clock_rules(spark):
    assert one_col(spark, [5, 959, 2359, 2400, None], lambda c: clock_hour(fix_midnight(c)), "int") == [0, 9, 23, 0, None]
    assert one_col(spark, [-1, 199], clock_hour, "int") == [-1, 1]


def test_time_bucket(spark):
    hours = [0, 5, 6, 11, 12, 16, 17, 20, 21, 23, 24, -1, None]
    expected = ["Late Night/Early Morning"] * 2 + ["Morning"] * 2 + ["Afternoon"] * 2 + ["Evening"] * 2 + ["Night"] * 4 + [None]
    assert one_col(spark, hours, time_bucket, "int") == expected


def test_time_block(spark):
    got = one_col(spark, [0, 559, 600, 2359, 2400, None], time_block, "int")
    assert got == ["0001-0559", "0001-0559", "0600-0659", "2300-2359", "0001-0559", None]


def test_delay_groups_and_bands(spark):
    signed = [-16.0, -15.0, -1.0, 0.0, 14.0, 15.0, 179.0, 180.0, None]
    assert one_col(spark, signed, delay_group, "double") == [-2, -1, -1, 0, 0, 1, 11, 12, None]
    miles = [249.0, 250.0, 2499.0, 2500.0, 5000.0, None]
    assert one_col(spark, miles, distance_group, "double") == [1, 2, 10, 11, 11, None]
    assert one_col(spark, [14.0, 15.0, None], delay_indicator, "double") == [0, 1, None]


def test_signed_delay(spark):
    df = spark.createDataFrame(
        [(2350, 10, 20.0), (5, 2355, 0.0), (900, 900, 0.0), (900, None, 0.0), (900, 905, None)], "s int, a int, m double"
    )
    got = [r[0] for r in df.select(signed_delay(F.col("s"), F.col("a"), F.col("m"))).collect()]
    assert got == [20.0, -10.0, 0.0, None, None]


@pytest.mark.parametrize(
    "flag,minutes,expected",
    [(1, 14.0, 0), (1, 15.0, 1), (0, 15.0, 0), (0, 16.0, 1), (None, 30.0, None), (1, None, 1)],
)
def test_flag_repair(spark, flag, minutes, expected):
    df = spark.createDataFrame([(flag, minutes)], "f int, m double")
    assert df.select(repaired_flag(F.col("f"), F.col("m"))).first()[0] == expected


def test_plain_city_names_are_cased_like_all_others(spark):
    """Names made up for the test, on both sides of what counts as plain."""
    names = ["DALLAS, tx", "st. louis, MO", "dallas/fort worth, TX", " new york, NY", "two  spaces", "nan", "NAN", "Nan", "break\n", "", "o'hare", "são paulo", None]
    found = spark.createDataFrame([(n,) for n in names], "name string").select(standardize_city(F.col("name"))).collect()
    assert [row[0] for row in found] == ["Dallas, Tx", "St. Louis, Mo", "Dallas/Fort Worth, Tx", "New York, Ny", "Two  Spaces", None, None, "Nan", "Break", "", "O'Hare", "São Paulo", None]
