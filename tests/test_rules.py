"""Edge cases of the column rules, with ANSI mode on and off.

The rules must give the lenient answer in either mode: bad text becomes
NULL (or the documented fallback label), never an error.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from screenlake.functions import rules


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def session(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield spark
    spark.conf.set("spark.sql.ansi.enabled", before)


def apply(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_to_int(session):
    assert apply(session, rules.to_int, ["7", "12.7", " 12 ", "-3", "abc", None, "", "1e5", "123.0", "99999999999", ".5"]) == [
        7, 12, 12, -3, None, None, None, None, 123, None, None
    ]


def test_to_num_of_digits_and_dots(session):
    # The full pattern decides about text of more than 300 characters.
    assert apply(session, rules.to_num, ["7", "7.", "0.25\n", ".", "1.2.3", "9" * 310, "0" * 310 + "4"]) == [7.0, 7.0, 0.25, None, None, None, 4.0]


def test_to_num(session):
    assert apply(session, rules.to_num, ["0.42", ".05", "1e-1", " 0.5 ", "n/a", "NaN", "", None, "-0.1", "1e999", "5%"]) == [
        0.42, 0.05, 0.1, 0.5, None, None, None, None, -0.1, None, None
    ]


def test_suburb(session):
    got = apply(session, rules.extract_suburb, [
        "1 A St, Carlton, VIC 3053", "1 A St, Carlton, VIC, 3053", "1 A St, Carlton", "a,b,c", None, "",
    ])
    assert got == ["Carlton", "VIC", "1 A St", None, None, None]


def test_phone(session):
    got = apply(session, rules.validate_phone, ["5550 0199", "555-0100", "n/a", None, "(02) 5550 0100"])
    assert got == ["5550 0199", None, None, None, "(02) 5550 0100"]


def test_birth_date(session):
    got = apply(session, rules.parse_birth_date, ["29/02/2000", "31/02/1990", "1990-02-01", " 01/02/1990", "1/2/1990", "unknown", None])
    assert got == [dt.date(2000, 2, 29), None, None, None, None, None, None]


def test_detection_date(session):
    got = apply(session, rules.parse_detection_date, [
        "2024-01-05", "05/01/2024", "2024/01/05", "2024-01-05T00:00:00", " 2024-1-5 ", "2024", "2024-02-30", None,
    ])
    assert got == [
        dt.date(2024, 1, 5), None, None, dt.date(2024, 1, 5), dt.date(2024, 1, 5), dt.date(2024, 1, 1), None, None
    ]


def test_age_and_band(session):
    as_of = dt.date(2025, 6, 1)
    dobs = ["06/06/2005", "07/06/2005", "01/07/2025", None, "01/01/1940", "unknown"]
    df = session.createDataFrame([(d,) for d in dobs], "x string")
    dob = rules.parse_birth_date("x")
    rows = df.select(rules.age_years(dob, as_of).alias("a"), rules.age_band(rules.age_years(dob, as_of)).alias("b")).collect()
    assert [r.a for r in rows] == [20, 19, 0, None, 85, None]
    assert [r.b for r in rows] == ["20–40", "<20", "<20", "80+", "80+", "80+"]


def test_language_income_insurance(session):
    assert apply(session, rules.recode_language, ["Other", "other", None, "English"]) == ["English", "other", None, "English"]
    assert apply(session, rules.income_band, ["29999.99", "30000", "70000", "120000", "50,000", None, "$61000", "1e5", "0", "-1"]) == [
        "Low", "Middle", "Upper-Middle", "High", "High", "High", "High", "High", "Low", "Low"
    ]
    assert apply(session, rules.insurance_class, ["Private", "Public", "private", None]) == [
        "Private", "Government", "Uninsured", "Uninsured"
    ]


def test_flags(session):
    got = apply(session, rules.flag_to_int, ["True", "YES", "1", "False", "1.0", "maybe", None, " t ", "y", "No"])
    assert got == [1, 1, 1, 0, 0, 0, 0, 1, 1, 0]


def test_stage_and_detection_type(session):
    assert apply(session, rules.stage_ordinal, ["I", "IV", "iv", "Stage I", None, " I"]) == [1, 4, None, None, None, None]
    got = apply(session, rules.detection_type, ["routine check", "symptom screen", "asymptomatic", "Screening", None])
    assert got == ["Proactive", "Proactive", "Reactive", "Other", "Other"]


def test_rounding_mean_max_and_tiers(session):
    assert apply(session, rules.round_float, [0.285], "double")[0] == pytest.approx(0.28, abs=1e-7)
    cols = [f"c{i}" for i in range(8)]
    rows = [tuple([0.25] * 8), tuple([0.285] * 7 + [None])]
    df = session.createDataFrame(rows, ", ".join(f"{c} double" for c in cols))
    out = df.select(rules.row_mean(cols).alias("m"), rules.row_max(cols).alias("x")).collect()
    assert (out[0].m, out[0].x) == (0.25, 0.25)
    assert (out[1].m, out[1].x) == (None, 0.29)
    tiers = apply(session, lambda c: rules.probability_tier([c, c]), [0.149, 0.15, 0.39, 0.395, 0.40, 0.59, 0.591, None], "double")
    assert tiers == ["Low", "Moderate", "Moderate", "Critical", "High", "High", "Critical", "Critical"]
    scores = apply(session, lambda c: rules.score_tier(rules.to_int(c)), ["19", "20", "49.5", "50", "74", "75", None])
    assert scores == ["Low", "Moderate", "Moderate", "High", "High", "Critical", "Critical"]


def test_percent(session):
    df = session.createDataFrame([(2, 3), (1, 0)], "a long, b long")
    assert [r[0] for r in df.select(rules.percent("a", "b")).collect()] == [66.67, None]


def test_tier_options(session):
    contiguous = apply(
        session, lambda c: rules.probability_tier([c, c], contiguous=True), [0.149, 0.395, 0.599, 0.60, None], "double"
    )
    assert contiguous == ["Low", "Moderate", "High", "Critical", "Critical"]
    labelled = apply(session, lambda c: rules.probability_tier([c, c], null_label="Unknown"), [None, 0.395], "double")
    assert labelled == ["Unknown", "Critical"]
    scores = apply(session, lambda c: rules.score_tier(rules.to_int(c), null_label="Unknown"), [None, "80"])
    assert scores == ["Unknown", "Critical"]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Australia/Sydney"])
def test_wall_clock_round_trip_ignores_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        # Includes the hours that daylight saving skips or repeats in those zones.
        values = [dt.datetime(2025, 3, 9, 2, 30), dt.datetime(2025, 4, 6, 2, 30), dt.datetime(2025, 1, 6, 2, 0, 0, 250000)]
        df = spark.createDataFrame([(v,) for v in values], "t timestamp_ntz")
        ms = df.select(rules.utc_epoch_millis("t").alias("ms"))
        expected = [int((v - dt.datetime(1970, 1, 1)).total_seconds() * 1000) for v in values]
        assert [r.ms for r in ms.collect()] == expected
        back = ms.select(rules.utc_wall_clock(F.timestamp_millis("ms")).alias("t"))
        assert [r.t for r in back.collect()] == values
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
