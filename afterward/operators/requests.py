"""Parse and validate the JSON bodies of scoring requests. Supports batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUMBER_FIELDS = ("age", "time_in_hospital", "num_lab_procedures")
TEXT_FIELDS = ("gender",)
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_requests(requests: DataFrame) -> DataFrame:
    """Parse ``request_body`` into four typed columns and add a rejection ``reason``, null for valid requests.

    Fields are parsed as variants to preserve their JSON type, so a numeric gender is rejected rather than cast.
    """
    fields = (*NUMBER_FIELDS, *TEXT_FIELDS)
    # Spark ignores trailing content after the first JSON value, so wrap the body in an array to parse all of it.
    # A final sentinel element, which the body cannot predict, detects bodies that close the array early.
    sentinel = F.xxhash64("request_body")
    wrapped = F.concat(
        F.lit("["),
        "request_body",
        F.lit(',{"age":'),
        sentinel.cast("string"),
        F.lit("}]"),
    )
    schema = f"array<struct<{', '.join(f'{name}: variant' for name in fields)}>>"
    parsed = F.col("_parsed")
    is_well_formed = (F.array_size(parsed) == 2) & (
        F.get(parsed, 1)["age"].try_cast("bigint") == sentinel
    )

    body = F.col("_body")
    typed_columns = {
        name: (_parse_string if name in TEXT_FIELDS else _parse_int)(body[name])
        for name in fields
    }
    invalid_fields = F.concat_ws(
        ", ", *[F.when(F.isnull(name), name) for name in fields]
    )
    error_message = F.concat(F.lit("missing or invalid: "), invalid_fields)
    reason = F.when(body.isNull(), "not a JSON object").when(
        invalid_fields != "", error_message
    )
    return (
        requests.withColumn(
            "_parsed", F.from_json(wrapped, schema, STRICT_JSON_OPTIONS)
        )
        .withColumn("_body", F.when(is_well_formed, F.get(parsed, 0)))
        .withColumns(typed_columns)
        .withColumn("reason", reason)
        .drop("_parsed", "_body")
    )


def _parse_string(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def _parse_int(value: Column) -> Column:
    """Parse a 32-bit integer from a JSON number or a string of digits. Return null if invalid."""
    variant_type = F.schema_of_variant(value)
    text = value.try_cast("string")
    return (
        F.when(variant_type == "BIGINT", value.try_cast("int"))
        .when(
            (variant_type == "DOUBLE") & (value.try_cast("double") % 1 == 0),
            value.try_cast("int"),
        )
        .when(
            ((variant_type == "STRING") | variant_type.startswith("DECIMAL"))
            & text.rlike(r"\A-?[0-9]+\z"),
            text.try_cast("int"),
        )
    )
