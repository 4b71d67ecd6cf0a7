"""Parse JSON against a declared schema, distinguishing malformed documents from those with missing fields."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    inline,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, BooleanType, DataType, StructType

DOCUMENT_COLUMN = "document"
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Randomized so that input data cannot collide with or spoof the field name.
SENTINEL_FIELD = f"_{uuid.uuid4().hex}"


def parse_documents(df: DataFrame, schema: str, text: str = "line") -> DataFrame:
    """Parse the JSON in `text` into a `document` column of type `schema`, a struct or an array of structs.

    The result is null unless the input is exactly one complete value of that type. On its own, `from_json`
    partially parses truncated input, ignores trailing text and accepts an object as an array. To detect these
    cases, the input is wrapped in an array with a sentinel as the second element. Input that closes the array,
    adds elements or is truncated displaces the sentinel, and cannot spoof it or the array's field name.
    """
    document_type = DataType.fromDDL(schema)
    is_array = isinstance(document_type, ArrayType)
    (document_type.elementType if is_array else document_type).add(
        SENTINEL_FIELD, BooleanType()
    )
    sentinel = f'{{"{SENTINEL_FIELD}":true}}'
    envelope = concat(
        lit(f'{{"{SENTINEL_FIELD}":['),
        text,
        lit(f",[{sentinel}]]}}" if is_array else f",{sentinel}]}}"),
    )
    parsed = from_json(
        envelope,
        StructType().add(SENTINEL_FIELD, ArrayType(document_type)),
        STRICT_JSON_OPTIONS,
    )

    payload = get(SENTINEL_FIELD, 0)
    trailer = get(SENTINEL_FIELD, 1)
    is_valid = (get(trailer, 0) if is_array else trailer)[SENTINEL_FIELD]
    document = (
        transform(payload, lambda element: element.dropFields(SENTINEL_FIELD))
        if is_array
        else payload.dropFields(SENTINEL_FIELD)
    )
    # Filters cannot be pushed below a generator, so each line is parsed once regardless of downstream use.
    unwrapped_df = df.select("*", inline_outer(array(parsed)))
    return unwrapped_df.select(
        *df.columns, when(is_valid, document).alias(DOCUMENT_COLUMN)
    )


def flatten_objects(parsed_df: DataFrame) -> DataFrame:
    """Return one row per valid JSON object, with its fields as columns."""
    return parsed_df.filter(isnotnull(DOCUMENT_COLUMN)).select(f"{DOCUMENT_COLUMN}.*")


def explode_arrays(parsed_df: DataFrame) -> DataFrame:
    """Return one row per element of each valid JSON array, with its fields as columns."""
    return parsed_df.select(inline(DOCUMENT_COLUMN))


def get_malformed_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the input rows that do not contain a valid document."""
    return parsed_df.filter(isnull(DOCUMENT_COLUMN)).drop(DOCUMENT_COLUMN)
