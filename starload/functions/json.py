"""Classification of JSON values held as Spark VARIANT values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_kind(value: Column) -> Column:
    """JSON kind of a (small) variant: string, number, boolean, null, object or array.

    A SQL null (the key is absent) gives SQL null; a JSON null gives 'null'.
    The variant's type name is computed once and classified.
    """
    return F.when(value.isNull(), F.lit(None).cast("string")).otherwise(_classify(F.schema_of_variant(value)))


def _classify(schema: Column) -> Column:
    return (
        F.when(schema == "VOID", F.lit("null"))
        .when(schema.startswith("OBJECT"), F.lit("object"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .when(schema == "STRING", F.lit("string"))
        .when(schema == "BOOLEAN", F.lit("boolean"))
        .otherwise(F.lit("number"))
    )


def envelope_problem_of(doc: Column, data: Column) -> Column:
    """Why a parsed document is not an envelope, given ``doc`` (the parsed variant) and ``data``.

    ``data`` is ``try_variant_get(doc, '$.data', 'variant')``. Only cheap
    structural checks are made; no schema of the whole document is built.
    """
    as_object = F.try_variant_get(doc, "$", "map<string,variant>")
    return (
        F.when(doc.isNull(), F.lit("malformed_json"))
        .when(as_object.isNull(), F.lit("not_object"))
        .when(data.isNull(), F.lit("missing_data"))
        .when(F.try_variant_get(data, "$", "array<variant>").isNull(), F.lit("data_not_array"))
    )


def envelope_problem(body: Column) -> Column:
    """Why a text is not a ``{"data": [...]}`` envelope, or null when it is one.

    Reasons: ``malformed_json`` (not one valid JSON value, e.g. cut off),
    ``not_object`` (valid JSON but not an object), ``missing_data`` (an object
    without a ``data`` member) and ``data_not_array`` (including a JSON null).
    For large bodies prefer ``sources.landing.parse_envelopes``, which parses
    each body once.
    """
    doc = F.try_parse_json(body)
    return envelope_problem_of(doc, F.try_variant_get(doc, "$.data", "variant"))
