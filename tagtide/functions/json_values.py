"""Strict JSON parsing against a declared schema.

`from_json` is fast, but it coerces numbers to strings, accepts trailing content and lets one bad
element invalidate an array. Its result is therefore used only when none of these can have
occurred. The few remaining rows are reparsed value by value using Spark's `variant` type.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType, VariantType

_STANDARD_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}

# Possible first characters of a number, array or object that `from_json` coerced to a string.
_NON_STRING_STARTS = '-0123456789[{"'


def with_json(df: DataFrame, input_col: str, output_col: str, schema: str) -> DataFrame:
    """Add `output_col` by parsing `input_col` as `schema`; null unless it is one valid JSON value.

    The schema supports structs, arrays, `bigint`, `string` and `variant` (any value). Values that
    don't match their declared type become null without affecting the others.
    As a side effect, the session allows duplicate variant keys, as JSON does; the last one wins.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    data_type = DataType.fromDDL(schema)
    text = F.col(input_col)
    sentinel = F.xxhash64(input_col)

    # Both parsers stop after the first value. To detect trailing content, wrap the text with its
    # own hash as a sentinel that must directly follow it.
    def wrap(prefix: str, infix: str, suffix: str) -> Column:
        return F.concat(
            F.lit(prefix), text, F.lit(infix), sentinel.cast("string"), F.lit(suffix)
        )

    fast_parsed = F.from_json(
        wrap('{"items":[', ',null],"seal":', "}"),
        f"items array<{schema}>, seal bigint, error string",
        _STANDARD_JSON,
    )
    value = F.get("_quick.items", 0)
    is_valid = F.col("_quick.error").isNull() & (F.col("_quick.seal") == sentinel)
    is_exact = (
        is_valid & (F.size("_quick.items") == 2) & ~_may_be_coerced(value, data_type)
    )
    variant = F.when(F.col("_is_exact"), None).otherwise(
        F.try_parse_json(wrap("[", ",", "]"))
    )
    result = F.when(F.col("_is_exact"), value).when(
        F.try_variant_get("_variant", "$[1]", "bigint") == sentinel,
        _read_variant(F.col("_variant"), "$[0]", data_type),
    )
    return (
        df.withColumn("_quick", fast_parsed)
        .withColumn("_is_exact", is_exact)
        .withColumn("_variant", variant)
        # The generator blocks predicate pushdown, which would parse the text again.
        .select(*df.columns, F.explode(F.array(result)).alias(output_col))
    )


def is_present(value: Column) -> Column:
    """Check that a `variant` field is neither SQL null nor JSON null."""
    return value.isNotNull() & ~F.is_variant_null(value)


def _may_be_coerced(value: Column, schema: DataType) -> Column:
    """Check whether any string in `value` may have been coerced from another JSON type."""
    match schema:
        case StructType():
            return reduce(
                or_, (_may_be_coerced(value[f.name], f.dataType) for f in schema)
            )
        case ArrayType():
            found = F.exists(
                value, lambda item: _may_be_coerced(item, schema.elementType)
            )
        case StringType():
            found = F.ascii(value).isin(*map(ord, _NON_STRING_STARTS)) | value.isin(
                "true", "false"
            )
        case _:
            return F.lit(False)
    return found.eqNullSafe(True)


def _read_variant(value: Column, path: str, schema: DataType) -> Column:
    """Extract `path` from a variant as `schema`, with null for each type mismatch."""
    match schema:
        case StructType():
            return F.struct(
                *(
                    _read_variant(value, f"{path}.{field.name}", field.dataType).alias(
                        field.name
                    )
                    for field in schema
                )
            )
        case ArrayType():
            items = F.try_variant_get(value, path, "array<variant>")
            return F.transform(
                items, lambda item: _read_variant(item, "$", schema.elementType)
            )
        case VariantType():
            return F.try_variant_get(value, path, "variant")
        case _:
            expected = schema.simpleString()
            actual = F.schema_of_variant(F.try_variant_get(value, path, "variant"))
            return F.when(
                actual == expected.upper(), F.try_variant_get(value, path, expected)
            )
