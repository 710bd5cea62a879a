"""JSON access for live profiles and filing histories, as VARIANT expressions.

Documents are parsed once into VARIANT and read with path lookups that give
NULL (never an error) when a field is absent, JSON null or of another shape.
Text that is not valid JSON -- including an object that repeats a key -- parses
to NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NAME_CHANGE = "change-of-name"
ADDRESS = "address"
# Filing categories kept in the stored live history.
KEPT_FILING_CATEGORIES = (NAME_CHANGE, ADDRESS)


def framed(text: Column | str) -> Column:
    """JSON ``text`` parsed inside an array that a marker closes, for ``unframed``; NULL when that isn't valid JSON."""
    text = F.col(text) if isinstance(text, str) else text
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"~end~"]')))


def unframed(array: Column) -> Column:
    """The one document in ``framed`` text, or NULL when there was more or less than one.

    The parser stops after the first value it completes, so on its own it
    accepts a document with anything behind it.  Here the marker must follow
    the document.
    """
    ends = F.try_variant_get(array, "$[1]", "string") == "~end~"
    return F.when(ends & ~has_field(array, "$[2]"), F.try_variant_get(array, "$[0]", "variant"))


def parse_json(text: Column | str) -> Column:
    """``text`` as VARIANT when all of it is one JSON document, else NULL."""
    return unframed(framed(text))


def as_variant(df: DataFrame, name: str) -> Column:
    """Column ``name`` as VARIANT: parsed when it holds JSON text, used as is when already VARIANT."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.VariantType):
        return F.col(name)
    return parse_json(name)


def field_text(v: Column, path: str) -> Column:
    """The value at ``path`` as text; NULL when absent or JSON null."""
    return F.try_variant_get(v, path, "string")


def is_object(v: Column) -> Column:
    """True when the VARIANT holds a JSON object (NULL input gives false)."""
    return F.coalesce(F.try_variant_get(v, "$", "struct<>").isNotNull(), F.lit(False))


def is_json_text(v: Column) -> Column:
    """True when the VARIANT holds a JSON string."""
    return F.coalesce(F.schema_of_variant(v) == "STRING", F.lit(False))


def has_field(v: Column, path: str) -> Column:
    """True when ``path`` exists, even if its value is JSON null."""
    return F.try_variant_get(v, path, "variant").isNotNull()


def items_array(history: Column) -> Column:
    """The history's ``items`` as ARRAY<VARIANT>; NULL when absent or not an array."""
    return F.try_variant_get(history, "$.items", "array<variant>")


def item_category(item: Column) -> Column:
    return F.try_variant_get(item, "$.category", "string")


def first_sic_code(profile: Column) -> Column:
    """First element of the profile's ``sic_codes`` as text; NULL if absent, empty, not an array or JSON null."""
    return F.try_variant_get(profile, "$.sic_codes[0]", "string")


def empty_variant_array() -> Column:
    return F.expr("cast(array() as array<variant>)")


def kept_history(items: Column, categories: tuple[str, ...] = KEPT_FILING_CATEGORIES) -> Column:
    """``{"items": [...]}`` with the elements of ``items`` whose category is exactly one of ``categories``, in order.

    ``items`` is a history's items array (see ``items_array``); other
    top-level keys of the history are dropped, and a history that is not an
    object or has no ``items`` array stores no items.
    """
    kept = F.filter(items, lambda x: item_category(x).isin(*categories))
    return F.to_variant_object(F.struct(F.coalesce(kept, empty_variant_array()).alias("items")))


def name_change_candidates(items: Column) -> Column:
    """ARRAY<STRUCT<pos, category, date, new_name>> of the change-of-name elements of ``items``, 0-based positions.

    ``items`` is a history's items array (see ``items_array``).  Elements
    that are not objects have no category, so they never qualify.
    """
    indexed = F.transform(
        items,
        lambda x, i: F.struct(
            i.alias("pos"),
            item_category(x).alias("category"),
            field_text(x, "$.date").alias("date"),
            field_text(x, "$.description_values.description").alias("new_name"),
        ),
    )
    return F.filter(indexed, lambda s: s["category"] == NAME_CHANGE)


def latest_name_change_position(items: Column) -> Column:
    """0-based position in ``items`` of the latest change-of-name element, or NULL when there is none.

    Latest means the greatest date compared as text; undated items rank last
    and equal dates go to the earliest position.  The choice is an array
    reduction inside each row, so it needs no shuffle or window.
    """
    ranked = F.transform(
        name_change_candidates(items),
        lambda s: F.struct(s["date"].isNotNull().alias("dated"), s["date"].alias("date"), (-s["pos"]).alias("neg_pos")),
    )
    return -F.array_max(ranked)["neg_pos"]
