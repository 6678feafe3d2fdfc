"""Landed range responses: envelope parsing, validity and reading records.

Bodies are parsed once with a declared envelope schema whose leaves are text.
Only a body that does not fit it, or has no list, is looked at again as plain
JSON, to tell broken text from valid JSON of another shape.  Unwrapping is ``posexplode`` over the parsed list, so it runs in
the scan's tasks without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intervallake.functions import parse_number, parse_timestamp, unreadable_timestamp
from intervallake.schemas import CORRUPT_FIELD, INTENSITY, READINGS_ENVELOPE, S, struct

JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_FIELD}

# The inside of a JSON string, or a number that is a value and no key.
STRING_OR_NUMBER = (r'"((?:[^"\\]|\\.)*+)"'
                    r"|((?>-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?))(?!\s*:)")


def quoted_numbers(json) -> Column:
    """JSON text with every number as a string, so that reading it as text keeps its digits.

    The JSON reader turns ``1.50`` into ``1.5`` and ``1e2`` into ``100.0``.  Text that is no JSON
    stays so.
    """
    return F.regexp_replace(json, STRING_OR_NUMBER, '"$1$2"')


def parse_envelope(responses: DataFrame, schema=READINGS_ENVELOPE, name: str = "env",
                   literal_numbers: bool = False) -> DataFrame:
    """Add struct column ``name``: the ``data`` list, whether the body is ``valid`` JSON, and ``has_data``.

    ``has_data`` tells whether there is a data key, whatever its value.  The
    body is parsed as the value of a key, so text that follows it makes it invalid.
    With ``literal_numbers`` a number read as text keeps its digits; where it is read as a
    number later, that makes no difference.
    """
    text = F.concat(F.lit('{"body":'), F.col("body"), F.lit("}"))
    parsed = F.col("__parsed")
    json = F.try_parse_json(text)
    valid = (F.when(parsed.isNull(), False).when(parsed[CORRUPT_FIELD].isNull(), True)
             .otherwise(json.isNotNull()))
    data = parsed["body"]["data"]
    has_data = data.isNotNull() | F.try_variant_get(json, "$.body.data", "variant").isNotNull()
    return (responses.withColumn("__parsed", F.from_json(
                quoted_numbers(text) if literal_numbers else text,
                struct(("body", schema), (CORRUPT_FIELD, S)), JSON_OPTIONS))
            .withColumn(name, F.struct(F.when(valid, data).alias("data"), valid.alias("valid"),
                                       has_data.alias("has_data")))
            .drop("__parsed"))


def valid_json(env: str = "env") -> Column:
    """The body is one JSON value, of whatever shape."""
    return F.col(f"{env}.valid")


def succeeded(env: str = "env") -> Column:
    """A fetch attempt succeeded: status 200 and a body that parses as JSON."""
    return (F.col("status") == 200) & valid_json(env)


def usable(env: str = "env") -> Column:
    """A success whose body holds a ``data`` list (possibly empty)."""
    return succeeded(env) & F.col(f"{env}.data").isNotNull()


def failure_reason(env: str = "env") -> Column:
    """Why a landed response yields no usable records, or NULL when it does."""
    return (F.when(F.col("status").isNull(), F.lit("transport"))
            .when(F.col("status") != 200, F.lit("status"))
            .when(~valid_json(env), F.lit("corrupt"))
            .when(~F.col(f"{env}.has_data"), F.lit("no_data")))


def has_unreadable_bound(env: str = "env") -> Column:
    """Some record of the body has a non-NULL bound that does not parse.

    Checked on the array before exploding, so quarantining a whole response
    needs no shuffle.
    """
    return F.coalesce(F.exists(F.col(f"{env}.data"), lambda r: unreadable_timestamp(r["from"])
                               | unreadable_timestamp(r["to"])), F.lit(False))


def record_texts(parsed: DataFrame, keep: list[str], env: str = "env") -> DataFrame:
    """One row per element of ``data`` with its 0-based position; leaves stay text."""
    exploded = parsed.select(*keep, F.posexplode(F.col(f"{env}.data")).alias("position", "r")).withColumn(
        "intensity", F.from_json("r.intensity", INTENSITY))
    return exploded.select(
        *(F.coalesce(F.col("r.region_id").try_cast("bigint"), c).alias(c) if c == "region_id" else c for c in keep), F.col("position").cast("int").alias("position"),
        F.col("r.from").alias("from_text"), F.col("r.to").alias("to_text"),
        F.col("intensity.actual").alias("intensity_actual"),
        F.col("intensity.forecast").alias("intensity_forecast"),
        F.col("intensity.index").alias("intensity_index"),
    )


def typed_records(texts: DataFrame) -> DataFrame:
    """Record texts typed by the lenient rules: bounds to UTC timestamps, measures to numbers."""
    return texts.withColumns({
        "from_ts": parse_timestamp("from_text"),
        "to_ts": parse_timestamp("to_text"),
        "intensity_actual": parse_number("intensity_actual"),
        "intensity_forecast": parse_number("intensity_forecast"),
    })


RESPONSE_KEEP = ["response_id", "request_id", "series_id", "region_id", "requested_at"]


def loadable_records(responses: DataFrame, quarantine: bool = True) -> DataFrame:
    """Typed records of usable responses; a response with an unreadable bound is dropped whole."""
    parsed = parse_envelope(responses).where(usable())
    if quarantine:
        parsed = parsed.where(~has_unreadable_bound())
    return typed_records(record_texts(parsed, RESPONSE_KEEP))


def quarantined_responses(responses: DataFrame) -> DataFrame:
    """Landed responses a load does not take, with the reason."""
    parsed = parse_envelope(responses)
    reason = F.coalesce(failure_reason(), F.when(has_unreadable_bound(), F.lit("unreadable_bound")))
    return parsed.withColumn("reason", reason).where(F.col("reason").isNotNull()).drop("env")


def triaged_responses(responses: DataFrame) -> DataFrame:
    """Each landed response parsed once: its reason for quarantine, or its parsed data list.

    ``reason`` is NULL for a usable response without unreadable bounds; those
    rows carry ``env`` (the parsed list) and no body, the others carry the raw
    body and no parse.  Write the result once (``materialize``) and derive
    both the records and the quarantine from it, so bodies are parsed once.
    """
    parsed = parse_envelope(responses)
    reason = F.coalesce(failure_reason(), F.when(has_unreadable_bound(), F.lit("unreadable_bound")))
    keep = [c for c in responses.columns if c != "body"]
    return parsed.withColumn("reason", reason).select(
        *keep, "reason",
        F.when(F.col("reason").isNull(), F.struct(F.col("env.data").alias("data"))).alias("env"),
        F.when(F.col("reason").isNotNull(), F.col("body")).alias("body"),
    )


def records_of(triaged: DataFrame) -> DataFrame:
    """Typed records of the usable responses of a :func:`triaged_responses` table."""
    return typed_records(record_texts(triaged.where(F.col("reason").isNull()), RESPONSE_KEEP))


def quarantine_of(triaged: DataFrame) -> DataFrame:
    """The quarantined responses of a :func:`triaged_responses` table, with the reason."""
    return triaged.where(F.col("reason").isNotNull()).drop("env")
