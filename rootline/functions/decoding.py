"""Decode untrusted bytes into text and typed JSON fields without failing the job on malformed input."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from rootline.functions.columns import ColumnOrName, as_column

STRING = "STRING"
BOOLEAN = "BOOLEAN"
STRING_ARRAY = "ARRAY<STRING>"

_STANDARD_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **dict.fromkeys(("maxStringLen", "maxNumLen"), str(2**31 - 1)),
}
_ONLY_STRINGS = r'^\[(?:[\s,]*+"(?:[^"\\]++|\\.)*+")*+\s*+\]$'


def decode_utf8(raw: ColumnOrName) -> Column:
    """Decode bytes as UTF-8, replacing each malformed sequence with U+FFFD. Nulls are preserved."""
    return F.make_valid_utf8(as_column(raw).cast("string"))


def is_malformed_utf8(raw: ColumnOrName) -> Column:
    """Check whether the bytes are invalid UTF-8. Null counts as valid."""
    return F.is_valid_utf8(as_column(raw).cast("string")).eqNullSafe(False)


def parse_json_fields(raw: ColumnOrName, types: Mapping[str, str]) -> Column:
    """Parse the given JSON fields for ``get_typed_field``: scalars as variants, and arrays as JSON strings.

    The result is null unless the bytes are exactly one JSON object in UTF-8. Spark's parser ignores
    content after a complete value, so the text is parsed as the first element of an array whose second
    element holds its checksum. Any trailing content displaces the checksum and fails validation.
    """
    text = F.try_validate_utf8(as_column(raw).cast("string"))
    checksum = F.xxhash64(raw)
    wrapped_json = F.concat(
        F.lit("["), text, F.lit(',{"_seal":'), checksum.cast("string"), F.lit("}]")
    )
    # A variant preserves the JSON type but is limited to 128 MiB, which a large child set can exceed.
    fields_ddl = "".join(
        f"{name}: {STRING if dtype == STRING_ARRAY else 'VARIANT'}, "
        for name, dtype in types.items()
    )
    parsed = F.from_json(
        wrapped_json, f"ARRAY<STRUCT<{fields_ddl}_seal: VARIANT>>", _STANDARD_JSON
    )

    def extract_verified_fields(envelope: Column) -> Column:
        fields = F.get(envelope["pair"], 0)
        trailer = F.get(envelope["pair"], 1)
        return F.when(trailer["_seal"].try_cast("bigint") == envelope["seal"], fields)

    # Bind the parsed value to a lambda argument so it is evaluated only once across all references.
    return F.transform(
        F.array(F.struct(parsed.alias("pair"), checksum.alias("seal"))),
        extract_verified_fields,
    )[0]


def get_typed_field(
    raw: ColumnOrName, fields: Column, name: str, json_type: str
) -> Column:
    """Extract a ``parse_json_fields`` field as ``STRING``, ``BOOLEAN`` or ``STRING_ARRAY``; null on type mismatch."""
    field = fields[name]
    if json_type != STRING_ARRAY:
        return F.when(
            F.schema_of_variant(field) == json_type, field.try_cast(json_type)
        )
    # Parsing with a schema has no size limit but coerces every element to a string, so check types separately.
    parsed = F.from_json(
        as_column(raw).cast("string"), f"{name} {STRING_ARRAY}", _STANDARD_JSON
    )
    return F.when(field.rlike(_ONLY_STRINGS), parsed[name])
