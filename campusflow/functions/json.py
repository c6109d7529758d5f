"""JSON access for raw feed records.

A record is parsed once into a VARIANT; fields are then read by path.  A JSON
``null`` counts as absent.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A JSON object is the only accepted record shape; text is trimmed of JSON white space.
_OBJECT_START = r"^[ \t\r\n]*\{"


def parse_whole(value: Column, type_: str = "variant") -> Column:
    """Parsed VARIANT (or ``type_``) of a text that is one JSON value from end to end, else null.

    Spark's parser ignores what follows the first value. As the first of two
    array elements, a value that is followed by more text breaks the array or
    changes its length. The filter keeps the parse to one per record.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), value, F.lit(',"end"]')))
    whole = F.filter(
        F.array(pair),
        lambda p: (F.try_variant_get(p, "$[1]", "string") == "end") & F.try_variant_get(p, "$[2]", "variant").isNull(),
    )
    return F.try_variant_get(F.get(whole, F.lit(0)), "$[0]", type_)


def parse_object(value: Column, type_: str = "variant") -> Column:
    """Parsed VARIANT of a JSON object, null for anything else.

    A struct as ``type_`` takes all its fields in one pass over the object; reading them by path searches it anew for
    each. A field whose value doesn't fit its type is null.
    """
    return F.when(value.rlike(_OBJECT_START), parse_whole(value, type_))


def reject_reason(value: Column, parsed: Column | None = None) -> Column:
    """Why a text is not a JSON object: 'null', 'not_json', 'not_object'; null when it is one.

    ``parsed`` is the text's ``parse_whole``, where a job has it already.
    """
    parsed = parse_whole(value) if parsed is None else parsed
    return (
        F.when(value.isNull(), F.lit("null"))
        .when(parsed.isNull(), F.lit("not_json"))
        .when(~value.rlike(_OBJECT_START), F.lit("not_object"))
    )


def get(v: Column, path: str, type_: str = "string") -> Column:
    return F.try_variant_get(v, path, type_)


def present(v: Column, path: str) -> Column:
    """True when the path holds a value other than JSON null."""
    return some(F.try_variant_get(v, path, "variant"))


def some(node: Column) -> Column:
    """True when a VARIANT is a value other than JSON null."""
    return node.isNotNull() & ~F.is_variant_null(node)


def json_text(v: Column, path: str) -> Column:
    """The JSON text of a nested value, null when absent or JSON null."""
    node = F.try_variant_get(v, path, "variant")
    return F.when(present(v, path), F.to_json(node))


def fields(v: Column, path: str = "$") -> Column:
    """The fields of a JSON object as map<string,variant>, without nulls; none if there is no object."""
    none = F.create_map().cast("map<string,variant>")
    return F.coalesce(F.map_filter(F.try_variant_get(v, path, "map<string,variant>"), lambda _, x: ~F.is_variant_null(x)), none)


def overlay(*objects: Column) -> Column:
    """One map<string,variant> of several: of fields with one name, the last that is not null stands."""
    out = objects[0]
    for later in objects[1:]:
        out = F.map_zip_with(out, later, lambda _, a, b: F.coalesce(b, a))
    return out
