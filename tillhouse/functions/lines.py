"""Parse individual lines of raw files with Spark's built-in CSV and JSON parsers."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    from_csv,
    from_json,
    get,
    lit,
    regexp_replace,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

# Quotes inside quoted fields are escaped by doubling; Spark expects a backslash by default.
CSV_DIALECT = {"escape": '"'}

CORRUPT_RECORD_COLUMN = "_unparsed"

# Valid numeric formats for CSV fields. Spark's parsers also accept Java's 18F, 12d and 0x1p3.
_NUMBER_PATTERNS = {
    IntegerType(): r"^[+-]?\d+$",
    DoubleType(): r"^\s*(?:[+-]?(?:(?:\d++\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|Inf(?:inity)?)|NaN)\s*$",
}

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_NUMBER = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"
_END_FIELD, _END_MARK = "_end", uuid.uuid4().hex


def to_string_schema(schema: StructType, *extra_fields: str) -> StructType:
    return StructType(
        [StructField(name, StringType()) for name in (*schema.names, *extra_fields)]
    )


def cast_cell(value: Column, data_type: DataType) -> Column:
    """Cast a numeric CSV field to `data_type`, or null if invalid. Other types pass through."""
    if data_type not in _NUMBER_PATTERNS:
        return value
    return when(value.rlike(_NUMBER_PATTERNS[data_type]), value.try_cast(data_type))


def with_csv_cells(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse `line` into string `cells`; `CORRUPT_RECORD_COLUMN` flags a wrong field count."""
    options = CSV_DIALECT | {"columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN}
    cells = from_csv(
        "line", to_string_schema(schema, CORRUPT_RECORD_COLUMN).simpleString(), options
    )
    return lines.withColumn("cells", _pushdown_barrier(cells))


def with_json_cells(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse `line` into a `cells` struct of strings, or null unless it is exactly one JSON object.

    Spark stops parsing after the first complete value and ignores trailing content. To detect
    this, the line is wrapped in an array ending with a random sentinel that producers cannot
    know. The sentinel is the second element only if the line holds a single object.
    """
    wrapped = concat(lit("["), "line", lit(f',{{"{_END_FIELD}":"{_END_MARK}"}}]'))
    values = from_json(
        wrapped, ArrayType(to_string_schema(schema, _END_FIELD)), _STRICT_JSON
    )
    is_single_object = get("cells", 1)[_END_FIELD] == _END_MARK
    cells = get("cells", 0).dropFields(_END_FIELD)

    # Spark normalizes numbers (1.50 to '1.5'), so quote them and reparse the rare affected lines.
    has_number = col("line").rlike(r'"\s*:\s*[-\d]')
    fields = "|".join(schema.names)
    numeric_field_pattern = (
        rf'(?<!\\)("(?:{fields})"\s*:\s*)({_JSON_NUMBER})(?=\s*[,}}])'
    )
    reparsed = from_json(
        regexp_replace("line", numeric_field_pattern, '$1"$2"'), schema
    )
    parsed_object = when(is_single_object, when(has_number, reparsed).otherwise(cells))
    return lines.withColumn("cells", values).withColumn(
        "cells", _pushdown_barrier(parsed_object)
    )


def _pushdown_barrier(value: Column) -> Column:
    """Wrap a value in a generator to block predicate pushdown, which would reparse the line."""
    return explode(array(value))
