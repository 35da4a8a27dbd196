"""Reading loosely typed JSON fields with the variant type.

Feeds send a number as a JSON number or as text, and use JavaScript-style
fallbacks where ``null``, ``0`` and ``""`` all mean "absent". These helpers
express those rules as column expressions over ``try_parse_json``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMERIC = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def parsed(text: Column) -> Column:
    """The JSON text as a variant; NULL when the text is NULL or not JSON."""
    return F.try_parse_json(text)


def kind(v: Column) -> Column:
    """The top-level JSON kind of a variant: OBJECT, ARRAY, STRING, BOOLEAN,
    VOID (JSON null) or a numeric type name. Meant for scalar fields: on a
    large object or array it builds the whole nested schema."""
    return F.regexp_extract(F.schema_of_variant(v), r"^([A-Z]+)", 1)


def is_object(v: Column) -> Column:
    """Whether the variant is a JSON object (a cast check; no schema is built)."""
    return F.try_variant_get(v, "$", "map<string,variant>").isNotNull()


def is_array(v: Column) -> Column:
    """Whether the variant is a JSON array (a cast check; no schema is built)."""
    return F.try_variant_get(v, "$", "array<variant>").isNotNull()


def field(v: Column, name: str) -> Column:
    """A field of a JSON object as a variant (SQL NULL when absent)."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def _is_numeric(k: Column) -> Column:
    return k.isin(*_NUMERIC) | (k == F.lit("DECIMAL"))


def truthy(f: Column) -> Column:
    """JavaScript truthiness of a JSON value: absent, null, false, 0 and ""
    are false; everything else, including the text "0", is true."""
    k = kind(f)
    empty_text = (k == F.lit("STRING")) & (F.try_variant_get(f, "$", "string") == F.lit(""))
    zero = _is_numeric(k) & (F.try_variant_get(f, "$", "double") == F.lit(0.0))
    false = (k == F.lit("BOOLEAN")) & ~F.coalesce(F.try_variant_get(f, "$", "boolean"), F.lit(False))
    return F.coalesce(f.isNotNull() & ~F.is_variant_null(f) & ~empty_text & ~zero & ~false, F.lit(False))


def as_number(f: Column) -> Column:
    """A JSON number, or text holding a number, as a double; NULL otherwise."""
    k = kind(f)
    text = F.trim(F.try_variant_get(f, "$", "string"))
    return (
        F.when(_is_numeric(k), F.try_variant_get(f, "$", "double"))
        .when(k == F.lit("STRING"), F.when(text.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"), text.try_cast("double")))
    )


def as_text(f: Column) -> Column:
    """A JSON scalar as text (numbers in their JSON spelling); NULL for JSON null,
    objects and arrays."""
    k = kind(f)
    return F.when(
        f.isNotNull() & ~F.is_variant_null(f) & ~k.isin("OBJECT", "ARRAY"),
        F.try_variant_get(f, "$", "string"),
    )


def first_truthy_number(v: Column, *names: str) -> Column:
    """The first of the named fields that is truthy, read as a number, else 0.

    A chosen value that does not read as a number also gives 0.
    """
    expr = F.lit(0.0)
    for name in reversed(names):
        f = field(v, name)
        expr = F.when(truthy(f), F.coalesce(as_number(f), F.lit(0.0))).otherwise(expr)
    return expr
