"""Scalar functions: lenient parsing, bands, calendar parts and name cleaning."""

from __future__ import annotations

import math
import re
from datetime import datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from intervallake.functions import (
    factor_level, intensity_level, parse_number, parse_timestamp,
    unreadable_timestamp, weekday_name,
)

UTC = timezone.utc


def _values(spark, texts, fn, out_type=None):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    rows = df.select("i", fn(F.col("s")).alias("v")).orderBy("i").collect()
    return [r.v for r in rows]


# Plain-Python statement of the bound rule, used as the brute-force reference.
_TS = re.compile(r"(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2})(?::(\d{2})(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?")


def reference_timestamp(text):
    if text is None:
        return None
    m = _TS.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        base = datetime(int(y), int(mo), int(d), int(h), int(mi), int(s or 0),
                        int((frac or ".0")[1:7].ljust(6, "0")), tzinfo=UTC)
    except ValueError:
        return None
    if zone and zone != "Z":
        sign = -1 if zone[0] == "-" else 1
        base -= sign * timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return base


_NUM = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?")


def reference_number(text):
    if text is None:
        return None
    t = text.strip()
    return float(t) if _NUM.fullmatch(t) else None


def test_timestamp_forms(spark):
    texts = ["2024-03-05T10:30Z", "2024-03-05T10:30:15Z", "2024-03-05T10:30+01:00",
             "2024-03-05 10:30:00", "2024-03-05T10:30", "2024-02-30T10:30Z", "2024-03-05T24:00Z",
             "2024-03-05T10:30:60Z", "12:30", "", "junk", None, " 2024-03-05T10:30Z",
             "2024-03-05T10:30:00.123456789-05:30", "2024-02-29T00:00Z", "2023-02-29T00:00Z"]
    got = _values(spark, texts, parse_timestamp)
    want = [reference_timestamp(t) for t in texts]
    assert [g and g.replace(tzinfo=UTC) for g in got] == want
    assert got[2] == datetime(2024, 3, 5, 9, 30)


def test_timestamp_does_not_depend_on_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2024-03-05 10:30",), ("2024-03-05T10:30+01:00",)], "s string")
        micros = [r[0] for r in df.select(F.unix_micros(parse_timestamp("s"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert micros == [1709634600000000, 1709631000000000]


def test_unreadable_only_for_non_null(spark):
    got = _values(spark, [None, "junk", "2024-01-01T00:00Z"], unreadable_timestamp)
    assert got == [False, True, False]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(
    st.none(),
    st.text(alphabet="0123456789-:TZ+. ", max_size=26),
    st.builds(lambda y, mo, d, h, mi, s, z: f"{y:04d}-{mo:02d}-{d:02d}T{h:02d}:{mi:02d}{s}{z}",
              st.integers(1990, 2030), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25),
              st.integers(0, 61), st.sampled_from(["", ":00", ":59", ":60", ":07.25"]),
              st.sampled_from(["", "Z", "+01:00", "-05:30", "+00:00"])),
), min_size=1, max_size=60))
def test_timestamp_matches_reference(spark, texts):
    got = _values(spark, texts, parse_timestamp)
    assert [g and g.replace(tzinfo=UTC) for g in got] == [reference_timestamp(t) for t in texts]


def test_number_forms(spark):
    texts = [" 12 ", "\t-5.5\n", "1.", ".5", "+3e2", "1e", "NaN", "1d", "2f", "1,87", "--", "",
             "n/a", "inf", "Infinity", " 1 2", "0x10", None, "-0", "1E+05", " 300 "]
    got = _values(spark, texts, parse_number)
    assert got == [reference_number(t) for t in texts]
    assert got[-1] == 300.0


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="0123456789.-+eE ,dfNa\t", max_size=12)),
                min_size=1, max_size=60))
def test_number_matches_reference(spark, texts):
    got = _values(spark, texts, parse_number)
    want = [reference_number(t) for t in texts]
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert (g is None and w is None) or (g is not None and w is not None and
                                             (g == w or (math.isinf(g) and math.isinf(w))))


@pytest.mark.parametrize("value,level", [
    (None, "unknown"), (float("nan"), "unknown"), (-5.0, "low"), (0.0, "low"), (100.0, "low"),
    (100.5, "moderate"), (200.0, "moderate"), (300.0, "high"), (300.5, "very high"),
])
def test_intensity_bands(spark, value, level):
    df = spark.createDataFrame([(value,)], "v double")
    assert df.select(intensity_level(F.col("v"))).first()[0] == level


@pytest.mark.parametrize("value,level", [
    (None, "unknown"), (0.0, "low"), (150.0, "low"), (150.1, "medium"), (400.0, "medium"),
    (400.5, "high"),
])
def test_factor_bands(spark, value, level):
    df = spark.createDataFrame([(value,)], "v double")
    assert df.select(factor_level(F.col("v"))).first()[0] == level


def test_weekday_names_are_full_english(spark):
    df = spark.createDataFrame([(datetime(2024, 1, 31, 23, 30, tzinfo=UTC),)], "t timestamp")
    assert df.select(weekday_name("t")).first()[0] == "Wednesday"


def test_long_fraction_keeps_its_offset_and_a_final_newline_is_junk(spark):
    texts = ["2024-01-01T00:00:00." + "0" * 60 + "+01:00", "2024-01-01T00:00\n"]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    got = [r.t for r in df.orderBy("i").select(F.date_format(parse_timestamp("t"), "yyyy-MM-dd HH:mm").alias("t")).collect()]
    assert got == ["2023-12-31 23:00", None]
