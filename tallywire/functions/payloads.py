"""JSON payload parsing and serialization."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    inline,
    struct,
    substring_index,
    to_json,
    when,
)

from tallywire.functions.amounts import finite_or_null
from tallywire.schemas import EVENT_FIELDS

_READ_OPTIONS = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "unparsed"}
_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def parse_json_payload(payload_col: str, schema: str) -> Column:
    """Parse a UTF-8 JSON column in permissive mode. Corrupt records go to ``unparsed`` if it is in the schema."""
    return from_json(col(payload_col).cast("string"), schema, _READ_OPTIONS)


def expand_struct(struct_col: Column) -> Column:
    """Expand a struct into columns, evaluating it only once per row.

    Catalyst inlines a projected expression into every downstream filter, which would reparse the payload
    for each predicate. It does not push filters through a generator.
    """
    return inline(array(struct_col))


def json_type(variant_schema: Column) -> Column:
    """Map a variant schema to its JSON type: string, number, boolean, null, array or object."""
    type_name = substring_index(variant_schema, "<", 1)
    return (
        when(type_name == "STRING", "string")
        .when(type_name == "VOID", "null")
        .when(type_name == "BOOLEAN", "boolean")
        .when(type_name == "ARRAY", "array")
        .when(type_name == "OBJECT", "object")
        .when(type_name.isNotNull(), "number")
    )


def json_number(value: Column) -> Column:
    """Cast a variant to double if it is a JSON number. Quoted numbers keep their quotes and so become null."""
    return to_json(value).try_cast("double")


def event_json() -> Column:
    """Serialize a transaction row as a JSON message. JSON has no NaN or infinity, so those become null."""
    fields = [
        finite_or_null().alias(name) if name == "amount" else col(name)
        for name in EVENT_FIELDS
    ]
    return to_json(struct(*fields), _WRITE_OPTIONS)
