"""Student uploads: each ``payload`` is a JSON array of objects with a name and two column families.

Non-string values are read as their JSON text, and numbers keep their original formatting.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.json_text import (
    escape_decimals,
    unescape_decimals,
    with_json_array_elements,
)
from tallymill.functions.text import evaluate_once

# Required fields of a student record, by column family.
STUDENT_COLUMNS = {
    "info": ("student_id", "class"),
    "score": ("understanding", "programming"),
}
STUDENT_FAMILIES = tuple(STUDENT_COLUMNS)

_REQUIRED_FIELDS_SCHEMA = "name string, " + ", ".join(
    f"{family} struct<{', '.join(f'{qualifier}: string' for qualifier in qualifiers)}>"
    for family, qualifiers in STUDENT_COLUMNS.items()
)
_ALL_FIELDS_SCHEMA = "name string, " + ", ".join(
    f"{family} map<string, string>" for family in STUDENT_FAMILIES
)
_STRING_STARTING_WITH_BRACE = r'"(?=\{|\\u007[bB])'


def validate_uploads(uploads: DataFrame) -> DataFrame:
    """Report each upload's validation status and the index of its first invalid element."""
    first_invalid_index = F.nullif(F.array_position("good", False), F.lit(0)) - 1
    status = (
        F.when(F.col("payload").isNull(), "missing")
        .when(F.col("good").isNull(), "malformed")
        .when(first_invalid_index.isNull(), "ok")
        .otherwise("has_bad")
    )
    return _with_validity_flags(uploads).select(
        "upload_id",
        status.alias("status"),
        F.zeroifnull(F.array_size("good")).alias("element_count"),
        F.zeroifnull(F.array_size(F.array_remove("good", False))).alias("good_count"),
        first_invalid_index.cast("int").alias("first_bad"),
    )


def validate_elements(uploads: DataFrame) -> DataFrame:
    """Parse uploads into one row per element, plus one row per payload that is not an array.

    Valid elements, which have a name and all required fields, get a ``record``. All other rows get a
    rejection ``reason`` and their raw ``text``.
    """
    elements = F.arrays_zip(
        _parse_records(_REQUIRED_FIELDS_SCHEMA).alias("record"),
        F.col("texts").alias("text"),
    )
    record = F.col("element.record")
    is_element = F.col("element_no").isNotNull()
    reason = (
        F.when(is_element, F.when(~_is_valid_record(record), "bad_element"))
        .when(F.col("unread").isNull(), "missing")
        .otherwise("malformed")
    )
    families = (
        F.struct(
            *(
                unescape_decimals(record[family][name]).alias(name)
                for name in qualifiers
            )
        ).alias(family)
        for family, qualifiers in STUDENT_COLUMNS.items()
    )
    is_valid = F.col("reason").isNull()
    return (
        _with_element_texts(uploads)
        .filter(~F.array_size("texts").eqNullSafe(0))
        .withColumn("unread", F.when(F.col("texts").isNull(), F.col("payload")))
        .select(
            "upload_id",
            "uploaded_at",
            "unread",
            F.posexplode_outer(elements).alias("element_no", "element"),
        )
        .withColumn("reason", reason)
        .select(
            "upload_id",
            "uploaded_at",
            "element_no",
            "reason",
            F.when(
                is_valid,
                F.struct(unescape_decimals(record["name"]).alias("name"), *families),
            ).alias("record"),
            F.when(
                ~is_valid,
                F.coalesce("unread", unescape_decimals(F.col("element.text"))),
            ).alias("text"),
        )
    )


def filter_valid_elements(validated: DataFrame) -> DataFrame:
    """Return the valid records from ``validate_elements``, with their index in the upload."""
    return validated.filter(F.col("reason").isNull()).select(
        "upload_id", "uploaded_at", "element_no", "record.*"
    )


def filter_invalid_elements(validated: DataFrame) -> DataFrame:
    """Return the rejected rows from ``validate_elements``: whole payloads, and elements with their index."""
    return validated.filter(F.col("reason").isNotNull()).select(
        "upload_id", "element_no", "reason", "text"
    )


def parse_valid_students(uploads: DataFrame) -> DataFrame:
    """Return the elements that have a name and all required fields, with their index in the upload."""
    return filter_valid_elements(validate_elements(uploads))


def build_student_puts(students: DataFrame) -> DataFrame:
    """Build puts for the required cells from the latest ``parse_valid_students`` record for each name."""
    latest_records = students.groupBy("name").agg(
        F.max(
            F.struct("uploaded_at", "upload_id", "element_no", *STUDENT_FAMILIES)
        ).alias("newest")
    )
    cells = [
        F.struct(
            F.lit(family).alias("col_family"),
            F.lit(qualifier).alias("qualifier"),
            F.col("newest")[family][qualifier].alias("cell_value"),
        )
        for family, qualifiers in STUDENT_COLUMNS.items()
        for qualifier in qualifiers
    ]
    return latest_records.select(
        F.col("newest.upload_id").alias("mutation_id"),
        F.col("name").alias("row_key"),
        F.lit("put").alias("op"),
        F.inline(F.array(*cells)),
        F.col("newest.uploaded_at").alias("written_at"),
        F.lit("upload").alias("origin"),
        "newest.element_no",
    )


def flatten_to_cells(uploads: DataFrame) -> DataFrame:
    """Flatten each element that has a name and both column families into one cell per family field."""
    record = F.col("record")
    has_name_and_families = record["name"] != ""
    for family in STUDENT_FAMILIES:
        has_name_and_families &= record[family].isNotNull()
    families = F.create_map(
        *(
            expr
            for family in STUDENT_FAMILIES
            for expr in (F.lit(family), record[family])
        )
    )
    return (
        _explode_elements(uploads, _ALL_FIELDS_SCHEMA)
        .filter(has_name_and_families)
        .select(
            "upload_id",
            "element_no",
            unescape_decimals(record["name"]).alias("row_key"),
            F.explode(families).alias("col_family", "members"),
        )
        .select(
            "*",
            F.inline(_deduplicate_map_entries(F.col("members"))).alias(
                "qualifier", "cell_value"
            ),
        )
        .withColumn("cell_value", unescape_decimals(F.col("cell_value")))
        .drop("members")
    )


def _is_valid_record(record: Column) -> Column:
    is_valid = record["name"].isNotNull() & (record["name"] != "")
    for family, qualifiers in STUDENT_COLUMNS.items():
        for qualifier in qualifiers:
            is_valid &= record[family][qualifier].isNotNull()
    return is_valid


def _deduplicate_map_entries(map_col: Column) -> Column:
    """Return the last map entry for each key, since the JSON parser preserves duplicate keys."""
    keys = F.map_keys(map_col)
    entries = F.map_entries(map_col)
    deduplicated = F.transform(
        F.array_distinct(keys),
        lambda key: F.element_at(
            entries, -F.array_position(F.reverse(keys), key).cast("int")
        ),
    )
    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), entries).otherwise(
        deduplicated
    )


def _with_validity_flags(uploads: DataFrame) -> DataFrame:
    """Add ``texts`` and a ``good`` array with one validity flag per element."""
    return _with_element_texts(uploads).withColumn(
        "good",
        evaluate_once(
            F.transform(_parse_records(_REQUIRED_FIELDS_SCHEMA), _is_valid_record)
        ),
    )


def _explode_elements(uploads: DataFrame, record_schema: str) -> DataFrame:
    elements = F.posexplode(_parse_records(record_schema)).alias("element_no", "record")
    return _with_element_texts(uploads).select("upload_id", "uploaded_at", elements)


def _with_element_texts(uploads: DataFrame) -> DataFrame:
    """Add ``json`` (the payload with decimals escaped) and ``texts`` (the text of each element)."""
    escaped = uploads.withColumn(
        "json", evaluate_once(escape_decimals(F.col("payload")))
    )
    return with_json_array_elements(escaped, "json", "texts")


def _parse_records(record_schema: str) -> Column:
    """Parse a payload with non-null ``texts`` into one record per element. Non-object elements become null."""
    # Once unquoted, a string element containing a JSON object is indistinguishable from a real object.
    # To tell them apart, parse a copy in which such strings are prefixed with an underscore.
    marked_texts = F.from_json(
        F.regexp_replace("json", _STRING_STARTING_WITH_BRACE, '"_'), "array<string>"
    )
    parsed_per_element = F.zip_with(
        "texts",
        marked_texts,
        lambda text, marked: F.when(
            marked.startswith("{"), F.from_json(text, record_schema)
        ),
    )
    # Parsing the whole array at once is much faster, but fails if any element is not an object.
    parsed_array = F.from_json("json", f"array<struct<{record_schema}>>")
    return F.when(
        F.col("texts").isNotNull(), F.coalesce(parsed_array, parsed_per_element)
    )
