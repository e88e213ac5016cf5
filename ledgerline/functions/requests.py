"""Strict decoding and canonical encoding of report request bodies.

A body is meant to be ``{"data_id": <int>, "type": <report type>}``.  Decoding
is strict, as a typed JSON decoder would be: a body decodes only when it is
exactly one JSON value (white space around it allowed) that is an object or
``null``; keys match ``data_id`` and ``type`` without regard to case; other
keys are ignored; ``data_id`` must be a 64-bit integer literal or null and
``type`` a string or null.  Missing or null fields become ``0`` and ``''``.
Anything else is *malformed*.

Everything is built from native variant functions, so decoding runs in the
JVM next to the scan.  ``parse_json`` alone stops at the end of the first value
and ignores trailing text, so the body is wrapped as ``[<body>,"<end mark>"]``:
trailing text then breaks the array, and a body that closes the array early
leaves the end mark out.  The mark is the body's own SHA-256, which no body can
contain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def _field(fields: Column, name: str) -> Column:
    matching = F.map_filter(fields, lambda k, v: F.lower(k) == F.lit(name))
    return F.try_element_at(F.map_values(matching), F.lit(1))


def with_decoded_request(df: DataFrame, body: str = "body") -> DataFrame:
    """``df`` plus ``data_id bigint``, ``type string`` and ``malformed boolean``.

    A malformed body gives null ``data_id`` and ``type``; a null body gives
    ``0`` and ``''`` like an empty request.

    The decoder is built in stages, one projection per intermediate value
    (parsed array, first element, its field map, the two fields).  Each value
    is used several times by the next stage, so Spark keeps the projections
    apart and parses each body once instead of once per use.
    """
    b = F.col(body)
    end_mark = F.sha2(b.cast("binary"), 256)
    wrapped = F.try_parse_json(F.concat(F.lit("["), b, F.lit(',"'), end_mark, F.lit('"]')))
    staged = df.withColumn("_items", F.try_variant_get(wrapped, "$", "array<variant>"))
    staged = staged.select(
        "*",
        F.try_element_at(F.col("_items"), F.lit(1)).alias("_value"),
        ((F.size("_items") == 2) & (F.try_variant_get(
            F.try_element_at(F.col("_items"), F.lit(2)), "$", "string") == end_mark)
         ).alias("_shape_ok")).drop("_items")
    staged = staged.select(
        "*",
        F.schema_of_variant("_value").alias("_kind"),
        F.try_variant_get(F.col("_value"), "$", "map<string,variant>").alias("_fields"),
    ).drop("_value")
    staged = staged.select(
        "*",
        _field(F.col("_fields"), "type").alias("_type_v"),
        _field(F.col("_fields"), "data_id").alias("_id_v"),
    ).drop("_fields")
    type_v, id_v, kind = F.col("_type_v"), F.col("_id_v"), F.col("_kind")
    type_ok = type_v.isNull() | F.schema_of_variant(type_v).isin("STRING", "VOID")
    id_ok = id_v.isNull() | F.schema_of_variant(id_v).isin("BIGINT", "VOID")
    is_null = kind == F.lit("VOID")
    is_object = kind.startswith("OBJECT")
    decoded = F.coalesce(F.col("_shape_ok") & (is_null | (is_object & type_ok & id_ok)),
                         F.lit(False))
    staged = staged.withColumn("_ok", b.isNull() | decoded)
    type_text = F.coalesce(F.try_variant_get(type_v, "$", "string"), F.lit(""))
    data_id = F.coalesce(F.try_variant_get(id_v, "$", "bigint"), F.lit(0).cast("bigint"))
    ok = F.col("_ok")
    return staged.select(
        *[c for c in df.columns],
        F.when(ok, F.when(b.isNull(), F.lit(0).cast("bigint")).otherwise(data_id))
        .alias("data_id"),
        F.when(ok, F.when(b.isNull(), F.lit("")).otherwise(type_text)).alias("type"),
        (~ok).alias("malformed"),
    )


def encode_request(data_id: Column | str = "data_id", type_: Column | str = "type") -> Column:
    """Canonical JSON text ``{"data_id":N,"type":"T"}`` with standard escaping.

    Null fields are written as ``0`` and ``""`` so that both keys are always
    present and decoding the text gives the same request back.
    """
    data_id = F.col(data_id) if isinstance(data_id, str) else data_id
    type_ = F.col(type_) if isinstance(type_, str) else type_
    return F.to_json(F.struct(
        F.coalesce(data_id.cast("bigint"), F.lit(0).cast("bigint")).alias("data_id"),
        F.coalesce(type_.cast("string"), F.lit("")).alias("type"),
    ))
