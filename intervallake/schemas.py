"""Declared schemas of the stored and landed tables.

Reading with a declared schema keeps types stable when a table is empty, when
partition values would otherwise be re-typed from folder names, and when older
files lack a column that newer ones carry.
"""

from pyspark.sql import types as T

S, L, I, D, TS, DT, B = (
    T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(),
    T.TimestampType(), T.DateType(), T.BooleanType(),
)


def struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Typed bronze readings: one row per stored interval of a series.
BRONZE_READINGS = struct(
    ("series_id", L), ("region_id", L), ("from_ts", TS), ("to_ts", TS),
    ("intensity_actual", D), ("intensity_forecast", D), ("seq", L),
    ("ingestion_ts", TS), ("date_part", DT),
)

# Flat reading records as landed: every leaf is still text.
LANDED_READINGS = struct(
    ("series_id", L), ("region_id", L), ("batch_id", L), ("seq", I),
    ("interval_from", S), ("interval_to", S), ("intensity_actual", S),
    ("intensity_forecast", S), ("intensity_index", S), ("ingestion_ts", TS),
)

# One row per attempt of a range request, with the raw body.
API_RESPONSES = struct(
    ("response_id", L), ("request_id", L), ("series_id", L), ("region_id", L),
    ("request_path", S), ("window_from", S), ("window_to", S), ("attempt", I),
    ("requested_at", TS), ("status", I), ("body", S),
)

# Full fetches of the wide fuel factor catalogue.
FACTOR_SNAPSHOTS = struct(
    ("snapshot_id", L), ("fetched_at", TS), ("status", I), ("body", S),
)

# Long fuel factor catalogue: one row per published (region, fuel, factor).
FUEL_FACTORS = struct(
    ("factor_id", L), ("region_id", L), ("fuel", S), ("gco2perkwh", S),
    ("published_at", TS),
)

REGIONS = struct(("region_id", L), ("code", S), ("name", S), ("country", S))

# Reading record inside a range response; leaves are text so that dirty
# numbers reach the lenient cast instead of failing the JSON reader, and the
# measures are parsed on their own so that an odd one spoils no other record.
# A record may name a region other than that of its request.
READING_RECORD = struct(("from", S), ("to", S), ("intensity", S), ("region_id", S))
INTENSITY = struct(("actual", S), ("forecast", S), ("index", S))

# Field that receives text the JSON reader cannot take as declared.
CORRUPT_FIELD = "_corrupt_record"

# Envelope of a range response.
READINGS_ENVELOPE = struct(("data", T.ArrayType(READING_RECORD)))

# Envelope of a factor snapshot: a list of fuel -> value objects.
FACTORS_ENVELOPE = struct(("data", T.ArrayType(T.MapType(S, S))))

# Silver detail: bronze columns, UTC calendar parts, unified measure and band.
SILVER_DETAIL = struct(
    *[(f.name, f.dataType) for f in BRONZE_READINGS.fields],
    ("date", DT), ("year", I), ("month", I), ("day", I), ("hour", I), ("weekday", S),
    ("intensity_value", D), ("intensity_level", S), ("processed_ts", TS),
)

# Silver daily: one row per (series, UTC day).
SILVER_DAILY = struct(
    ("series_id", L), ("date", DT), ("intensity_mean", D), ("intensity_max", D),
    ("interval_count", L), ("year", I), ("month", I), ("processed_ts", TS),
)

# Silver detail refined straight from landed records (keeps batch and position).
LANDED_DETAIL = struct(
    ("series_id", L), ("region_id", L), ("batch_id", L), ("seq", I), ("from_ts", TS),
    ("to_ts", TS), ("intensity_actual", D), ("intensity_forecast", D), ("ingestion_ts", TS),
    ("date", DT), ("year", I), ("month", I), ("day", I), ("hour", I), ("weekday", S),
    ("intensity_value", D), ("intensity_level", S), ("processed_ts", TS),
)

REGION_ZONES = struct(("region_id", L), ("time_zone", S))

TABLES = {
    "stored_readings": BRONZE_READINGS,
    "interval_readings": LANDED_READINGS,
    "api_responses": API_RESPONSES,
    "factor_snapshots": FACTOR_SNAPSHOTS,
    "fuel_factors": FUEL_FACTORS,
    "regions": REGIONS,
    "region_zones": REGION_ZONES,
}

READING_KEY = ["series_id", "from_ts", "to_ts"]
