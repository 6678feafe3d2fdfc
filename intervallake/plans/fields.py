"""Landing JSON records with every field that they carry, declared or not."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from intervallake.functions import parse_number, parse_timestamp
from intervallake.operators.reshape import leaf_paths
from intervallake.sinks import write_counted
from intervallake.sources.responses import quoted_numbers

#: Fields read as times, and the prefix of those read as numbers; all others stay text.
TIMES, NUMBERS = ("from", "to"), "intensity_"
REPORT = "column_name string, column_type string, present long, filled long, first_seen timestamp"


def found_fields(records: DataFrame, column: str) -> dict[str, tuple[tuple[str, ...], T.DataType]]:
    """The fields of a variant column by column name, with their keys and types.

    The name of a field in nested objects has all keys, joined by an underscore.
    """
    found = records.agg(F.schema_of_variant_agg(column)).first()[0]
    if not found or not found.startswith("OBJECT<"):
        return {}
    fields = {}
    schema = T.StructType.fromDDL(found[len("OBJECT<"):-1].replace("OBJECT<", "STRUCT<"))
    for path in leaf_paths(schema):
        name, kind = "_".join(path), schema
        if name in fields:
            raise ValueError(f"two fields give the column {name}: {fields[name][0]} and {path}")
        for key in path:
            kind = kind[key].dataType
        fields[name] = path, kind
    return fields


def _value(column: str, path: tuple[str, ...], kind: str) -> Column:
    return F.try_variant_get(column, "$" + "".join(f'["{key}"]' for key in path), kind)


def quoted(name: str) -> Column:
    """The column of exactly this name, whatever characters it has."""
    return F.col("`" + name.replace("`", "``") + "`")


def typed(name: str, text: Column) -> tuple[str, Column]:
    """The kind of a column and its value, by its name."""
    if name in TIMES:
        return "timestamp", parse_timestamp(text)
    return ("number", parse_number(text)) if name.startswith(NUMBERS) else ("text", text)


def land_all_fields(records: DataFrame, path: str, time_column: str = "requested_at") -> DataFrame:
    """Write JSON ``records`` as a table with a column for each field, and report the columns.

    ``records`` has the text of one object in ``record``.  Numbers keep their digits, and lists
    stay whole, as text.  Returned per column: its type, the records that have the field
    (``present``), those with a value that could be read (``filled``), and ``first_seen``.  With
    no fields, nothing is written.
    """
    spark = records.sparkSession
    parsed = records.select(time_column, F.try_parse_json(quoted_numbers("record")).alias("record"),
                            F.try_parse_json("record").alias("as_sent"))
    fields = found_fields(parsed, "record")
    if not fields:
        return spark.createDataFrame([], REPORT)
    columns = {name: typed(name, _value("as_sent" if isinstance(kind, T.ArrayType) else "record", keys, "string"))
               for name, (keys, kind) in fields.items()}
    # The report is counted while the table is written, as parsing is what takes the time.
    wide = parsed.select(
        F.unix_micros(time_column).alias("__time"), *(value.alias(name) for name, (_, value) in columns.items()),
        *(_value("record", fields[name][0], "variant").isNotNull().alias(f"__present_{i}") for i, name in enumerate(columns)))
    seen, metrics = Observation("found-fields"), []
    for i, name in enumerate(columns):
        present = F.col(f"__present_{i}")
        metrics += [F.count_if(present).alias(f"present_{i}"), F.count(quoted(name)).alias(f"filled_{i}"),
                    F.min(F.when(present, F.col("__time"))).alias(f"first_{i}")]
    write_counted(wide.observe(seen, *metrics).select(*map(quoted, columns)), path, "overwrite", what="records with all fields")
    found = [(name, kind, *(seen.get[f"{metric}_{i}"] for metric in ("present", "filled", "first")))
             for i, (name, (kind, _)) in enumerate(columns.items())]
    return spark.createDataFrame(found, REPORT.replace("timestamp", "long")).withColumn(
        "first_seen", F.timestamp_micros("first_seen"))
