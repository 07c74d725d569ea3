"""Strict JSON decoding with Spark's VARIANT type.

`try_parse_json` follows RFC 8259: NaN, truncated text and repeated keys give
null. `schema_of_variant` of a field tells its JSON kind, which a plain
`from_json` into a typed column would lose ("23.5" and 23.5 look alike).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_SCHEMAS = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def parse_object(text: Column) -> Column:
    """The text as a VARIANT when it is exactly one JSON object, else null."""
    # The parser stops at the end of the first value. As an element before a known last one, the
    # text has to end there too. The last one is the text's own digest, which no text can hold.
    mark = F.md5(text)
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')))
    alone = F.try_variant_get(both, "$[1]", "string") == mark
    v = F.try_variant_get(both, "$[0]", "variant")
    return F.when(alone & F.schema_of_variant(v).startswith("OBJECT<"), v)


def field(obj: Column, key: str) -> Column:
    """A top-level field as a VARIANT; SQL null when the key is absent."""
    return F.try_variant_get(obj, f"$.{key}", "variant")


def kind_of(schema: Column) -> Column:
    """JSON kind of a field from its variant schema text.

    'number', 'boolean', 'string', 'null', 'other' (list or object) or 'absent'.
    """
    return (
        F.when(schema.isNull(), F.lit("absent"))
        .when(schema.isin(*NUMBER_SCHEMAS) | schema.startswith("DECIMAL"), F.lit("number"))
        .when(schema == "BOOLEAN", F.lit("boolean"))
        .when(schema == "STRING", F.lit("string"))
        .when(schema == "VOID", F.lit("null"))
        .otherwise(F.lit("other"))
    )


def string_field(obj: Column, key: str) -> Column:
    """A field's text when it is a JSON string, else null."""
    f = field(obj, key)
    return F.when(F.schema_of_variant(f) == "STRING", F.try_variant_get(f, "$", "string"))


def number_value(var: Column, kind: Column) -> Column:
    """Numbers as doubles, booleans as 1.0 / 0.0, anything else null."""
    return (
        F.when(kind == "number", F.try_variant_get(var, "$", "double"))
        .when(kind == "boolean", F.try_variant_get(var, "$", "boolean").cast("double"))
    )


def bool_value(var: Column, kind: Column) -> Column:
    return F.when(kind == "boolean", F.try_variant_get(var, "$", "boolean"))
