"""Script transforms that pipe rows through an external program."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tallymill.functions.sql_text import quote_identifier, quote_literal

NULL_MARKER = r"\N"


def transform_with_script(
    df: DataFrame, command: str, output_schema: str, delimiter: str = "\t"
) -> DataFrame:
    """Pipe each partition through ``command`` as delimited lines and cast the output to ``output_schema``.

    ``NULL_MARKER`` represents null in both input and output. The job fails if the command exits with an
    error, if an input value contains the delimiter or a line break, or if an output field is missing or
    cannot be cast to its type.
    """
    serialized = df.select(
        *(_serialize_field(col_name, delimiter) for col_name in df.columns)
    )
    # Read the output as whole lines, because Spark would interpret the output delimiter as a regex.
    query = (
        f"SELECT TRANSFORM(*) ROW FORMAT DELIMITED FIELDS TERMINATED BY {quote_literal(delimiter)} "
        f"USING {quote_literal(command)} AS (line STRING) ROW FORMAT DELIMITED FIELDS TERMINATED BY '\\n'"
    )
    output = df.sparkSession.sql(
        query.replace("{", "{{").replace("}", "}}") + " FROM {sent}", sent=serialized
    )
    split_lines = output.select(F.split("line", re.escape(delimiter)).alias("fields"))
    schema_fields = enumerate(StructType.fromDDL(output_schema))
    return split_lines.select(
        *(
            _deserialize_field(F.get("fields", index), field)
            for index, field in schema_fields
        )
    )


def _serialize_field(col_name: str, delimiter: str) -> Column:
    text = F.col(quote_identifier(col_name)).cast("string")
    has_separator = text.contains(delimiter) | text.contains("\n") | text.contains("\r")
    error_message = f"Column {col_name} holds the delimiter or a line break."
    return (
        F.when(has_separator, F.raise_error(error_message))
        .otherwise(text)
        .alias(col_name)
    )


def _deserialize_field(text: Column, field: StructField) -> Column:
    error_message = F.concat(
        F.lit(f"The script's {field.name} is no {field.dataType.simpleString()}: "),
        text,
    )
    value = F.coalesce(text.try_cast(field.dataType), F.raise_error(error_message))
    missing_field_error = F.raise_error(
        f"The script printed a line without the field {field.name}."
    )
    return (
        F.when(text.isNull(), missing_field_error)
        .when(text != NULL_MARKER, value)
        .alias(field.name)
    )
