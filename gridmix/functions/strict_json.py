"""Strict JSON parsing that rejects partially valid input.

By default, ``from_json`` returns partial results for malformed documents and ignores content after
the first value. To detect both, the body is wrapped in an envelope, ``{KEY: {"values": [BODY], KEY:
[]}}``. The key is random, so a body that closes the envelope early cannot forge the second entry,
and one that reopens it adds a third. The envelope is valid only if the body is exactly one value.
"""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}
_KEY = f"k{secrets.token_hex(16)}"


def _parse_valid_frames(body: Column, schema: str) -> Column:
    def is_valid(envelope: Column) -> Column:
        entries = envelope[_KEY]
        has_expected_entries = (F.size(entries) == 2) & entries[_KEY].isNotNull()
        return (
            envelope["damaged"].isNull()
            & has_expected_entries
            & (F.size(entries["values"]) == 1)
        )

    wrapped = F.concat(
        F.lit(f'{{"{_KEY}":{{"values":['), body, F.lit(f'],"{_KEY}":[]}}}}')
    )
    envelope = F.from_json(
        wrapped, f"{_KEY} map<string, array<{schema}>>, damaged string", _JSON_OPTIONS
    )
    return F.filter(F.array(envelope), is_valid)


def parse_json_strict(body: Column, schema: str) -> Column:
    """Parse the body with the given DDL schema, returning null unless the entire body conforms."""
    return F.get(F.get(_parse_valid_frames(body, schema), 0)[_KEY]["values"], 0)


def is_json(body: Column) -> Column:
    """Check whether the body is exactly one complete JSON value of any type."""
    return F.size(_parse_valid_frames(body, "string")) == 1


def is_string_or_missing(field: Column) -> Column:
    """Check whether a ``variant`` field is a JSON string, JSON null or missing."""
    return field.isNull() | F.schema_of_variant(field).isin("STRING", "VOID")


def is_number_or_null(field: Column) -> Column:
    """Check whether a ``variant`` field is present and is a JSON number or JSON null."""
    type_name = F.substring_index(F.schema_of_variant(field), "(", 1)
    return field.isNotNull() & type_name.isin("DECIMAL", "BIGINT", "DOUBLE", "VOID")
