"""Column expressions that classify and unpack API response bodies.

A body is parsed once into a VARIANT (``try_parse_json``); every later test
reads that binary value instead of re-parsing text. JSON types are told apart
with ``schema_of_variant``, so ``"5"`` (a string) and ``5`` (a number) differ,
which a struct schema passed to ``from_json`` cannot tell.

Status of a response, first rule that applies:

* ``transport_error``: no body, or the transport reported a failure;
* ``api_error``: the body is an object with an ``error`` key (any value);
* ``malformed``: not one JSON object; the items array present, non-null and not
  an array (for the show search, also ``shows`` present but not an object);
  or an element that is neither null nor an object, or has a listed field of
  the wrong JSON type;
* ``empty``: the items array absent, null or without elements;
* ``ok``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

STRING = "string"
INTEGER = "integer"
BOOLEAN = "boolean"

# JSON integer types as reported by schema_of_variant; ``5.0`` is a DECIMAL.
INTEGER_SCHEMA = r"^(TINYINT|SMALLINT|INT|BIGINT)$"


@dataclass(frozen=True)
class Endpoint:
    """Where an endpoint's items live and the JSON type of each stored field."""
    name: str
    container: str | None          # key of the object holding ``items``, if nested
    fields: tuple[tuple[str, str], ...]

    @property
    def field_names(self) -> list[str]:
        return [f for f, _ in self.fields]


SEARCH = Endpoint("search", "shows", (
    ("id", STRING), ("name", STRING), ("description", STRING), ("total_episodes", INTEGER)))

EPISODES = Endpoint("episodes", None, (
    ("id", STRING), ("name", STRING), ("description", STRING), ("release_date", STRING),
    ("duration_ms", INTEGER), ("language", STRING), ("explicit", BOOLEAN), ("type", STRING)))

SPARK_TYPES = {STRING: "string", INTEGER: "bigint", BOOLEAN: "boolean"}


def _struct_of(names: list[str]) -> str:
    return "struct<" + ",".join(f"`{n}`:variant" for n in names) + ">"


def _present(value: Column) -> Column:
    """The key exists (JSON null counts as present)."""
    return value.isNotNull()


def _json_null(value: Column) -> Column:
    return F.coalesce(F.is_variant_null(value), F.lit(False))


def _type_ok(value: Column, kind: str) -> Column:
    schema = F.schema_of_variant(value)
    if kind == STRING:
        good = schema == "STRING"
    elif kind == BOOLEAN:
        good = schema == "BOOLEAN"
    else:
        good = schema.rlike(INTEGER_SCHEMA) & F.try_variant_get(value, "$", "bigint").isNotNull()
    return value.isNull() | _json_null(value) | good


def _elements_bad(endpoint: Endpoint, items: Column) -> Column:
    """Whether some element is neither null nor a well-typed object.

    Each element is cast to a struct of its listed fields once (``transform``),
    and the type tests then read that struct.
    """
    records = F.transform(items, lambda e: F.struct(
        _json_null(e).alias("is_null"),
        F.try_variant_get(e, "$", _struct_of(endpoint.field_names)).alias("record")))

    def bad(entry: Column) -> Column:
        record = entry.getField("record")
        wrong = F.lit(False)
        for field, kind in endpoint.fields:
            wrong = wrong | ~_type_ok(record.getField(field), kind)
        return ~entry.getField("is_null") & (record.isNull() | wrong)
    return F.coalesce(F.exists(records, bad), F.lit(False))


def parse_body(body: Column) -> Column:
    """The body as a VARIANT; NULL when it is not exactly one JSON value.

    The parser ignores what follows the first value. So the body is parsed as
    the first item of a list that ends with the body's own hash. Text behind the
    value, which could also close the list, would have to name that hash to go
    unnoticed, and no body can be made to hold its own hash.
    """
    mark = F.sha2(body.cast("binary"), 256)
    listed = F.try_parse_json(F.concat(F.lit("["), body, F.lit(',"'), mark, F.lit('"]')))
    return F.when(F.try_variant_get(listed, "$[1]", "string") == mark,
                  F.try_variant_get(listed, "$[0]", "variant"))


def _items_value(endpoint: Endpoint, doc: Column) -> tuple[Column, Column]:
    """(raw items value, whether its container is not an object)."""
    top = F.try_variant_get(doc, "$", _struct_of(["error", endpoint.container or "items"]))
    if endpoint.container:
        holder = top.getField(endpoint.container)
        holder_obj = F.try_variant_get(holder, "$", _struct_of(["items"]))
        return holder_obj.getField("items"), _present(holder) & holder_obj.isNull()
    return top.getField("items"), F.lit(False)


def status_of(endpoint: Endpoint, doc: Column, body: Column, transport_error: Column) -> Column:
    """The status of a response whose parsed body is ``doc``."""
    top = F.try_variant_get(doc, "$", _struct_of(["error", endpoint.container or "items"]))
    raw_items, container_bad = _items_value(endpoint, doc)
    items = F.try_variant_get(raw_items, "$", "array<variant>")
    items_bad = _present(raw_items) & ~_json_null(raw_items) & items.isNull()
    elements_bad = _elements_bad(endpoint, items)
    return (F.when(transport_error.isNotNull() | body.isNull(), F.lit("transport_error"))
            .when(top.isNull(), F.lit("malformed"))
            .when(_present(top.getField("error")), F.lit("api_error"))
            .when(container_bad | items_bad | elements_bad, F.lit("malformed"))
            .when(items.isNull() | (F.size(items) == 0), F.lit("empty"))
            .otherwise(F.lit("ok")))


def message_of(doc: Column, status: Column, transport_error: Column) -> Column:
    """error.message of an API error, the transport failure text, else NULL."""
    return (F.when(status == "api_error", F.try_variant_get(doc, "$.error.message", "string"))
            .when(status == "transport_error", transport_error))


def items_of(endpoint: Endpoint, doc: Column, status: Column) -> Column:
    """The items of an ok response as an array of variants, else NULL."""
    raw_items, _ = _items_value(endpoint, doc)
    return F.when(status == "ok", F.try_variant_get(raw_items, "$", "array<variant>"))


def item_fields(endpoint: Endpoint, element: Column) -> list[Column]:
    """The stored fields of one item, typed; NULL when missing or null."""
    record = F.try_variant_get(element, "$", _struct_of(endpoint.field_names))
    return [F.try_variant_get(record.getField(field), "$", SPARK_TYPES[kind]).alias(field)
            for field, kind in endpoint.fields]
