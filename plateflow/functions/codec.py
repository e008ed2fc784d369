"""JSON payload codec for the order topics.

Decoding is as strict as the order services' JSON reader.  A record is
rejected when its value is not exactly one JSON object, when a present field
is of the wrong JSON type or cannot be converted, when an amount has more than
two decimals, or when a status field holds a name outside the status enum.
``{}`` and unknown extra fields are fine; an object that names a field twice is
not.  Each decoded struct carries a ``reject_reason`` (null for accepted
records), so one pass yields both the typed rows and the quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plateflow.schemas import STATUSES, WIRE_FIELDS

_TIME_FIELDS = {"placedAt", "updatedAt", "cancelledAt"}
_STATUS_FIELDS = {"previousStatus", "newStatus"}
_ISO_LOCAL = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?$"


def once(column: Column) -> Column:
    """``column``, computed once per row however often later steps name it.

    The optimiser copies an expression into every filter and column that uses
    it, but never through a generator.
    """
    return F.explode(F.array(column))


def _end_mark(value: Column) -> Column:
    return F.xxhash64(value).cast("string")


def parse_value(value: Column) -> Column:
    """The JSON value of some bytes as element 0 of a variant; null if they are no JSON.

    The parser stops after the first complete value.  So the text is parsed
    as the first element of an array that ends with a checksum of the text:
    whatever follows the first value breaks the array or moves the checksum.
    """
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), _end_mark(value), F.lit("]"))))


def typed_payload(parsed: Column, value: Column, kind: str) -> Column:
    """Typed payload struct with ``reject_reason`` from a :func:`parse_value` column.

    ``kind`` is ``placed``, ``status`` or ``cancelled``.  Rejected records keep
    whatever fields did decode, so callers must test the reason.
    """

    def get(path: str, kind: str) -> Column:
        return F.try_variant_get(parsed, f"$[0]{path}", kind)

    def json_type(path: str) -> Column:
        return F.coalesce(F.schema_of_variant(get(path, "variant")), F.lit("VOID"))

    def nested(name: Column) -> Column:
        return name.startswith("OBJECT") | name.startswith("ARRAY")

    text = value.cast("string")
    whole = F.equal_null(F.try_variant_get(parsed, "$[1]", "string"), _end_mark(value))
    checks = [
        (value.isNull(), "null value"),
        (F.octet_length(value) == 0, "empty value"),
        (~F.is_valid_utf8(text), "invalid utf-8"),
        (parsed.isNull() | ~whole, "malformed json"),
        (~json_type("").startswith("OBJECT"), "not a json object"),
    ]
    typed = {}
    for wire, col in WIRE_FIELDS[kind]:
        path = f".{wire}"
        found, raw = json_type(path), get(path, "string")
        present = found != "VOID"
        if wire == "items":
            typed[col] = get(path, "array<string>")
            inner = F.exists(get(path, "array<variant>"), lambda item: F.coalesce(nested(F.schema_of_variant(item)), F.lit(False)))
            checks.append((present & (~found.startswith("ARRAY") | inner), "bad items"))
        elif wire == "totalAmount":
            typed[col] = raw.try_cast("decimal(18,2)")
            wide = raw.try_cast("decimal(38,18)")
            # Digits are counted in the text, since a conversion may round them away.
            finer = F.when(raw.rlike("[eE]"), wide != F.round(wide, 2)).otherwise(raw.rlike(r"\.[0-9]{2}[0-9]*[1-9]"))
            checks.append((present & (nested(found) | (found == "BOOLEAN")), "bad amount"))
            checks.append((finer, "amount has more than two decimals"))
            checks.append((present & typed[col].isNull(), "bad amount"))
        elif wire in _TIME_FIELDS:
            typed[col] = raw.try_cast("timestamp_ntz")
            checks.append((present & ((found != "STRING") | ~raw.rlike(_ISO_LOCAL) | typed[col].isNull()), f"bad {wire}"))
        else:
            typed[col] = raw
            checks.append((nested(found), f"bad {wire}"))
            if wire in _STATUS_FIELDS:
                checks.append((present & ~raw.isin(*STATUSES), f"unknown {wire}"))

    reason = F.lit(None).cast("string")
    for cond, why in reversed(checks):
        reason = F.when(F.coalesce(cond, F.lit(False)), F.lit(why)).otherwise(reason)
    return F.struct(*[v.alias(k) for k, v in typed.items()], reason.alias("reject_reason"))


def decode_columns(df: DataFrame, value_col: str, kinds: dict[str, Column]) -> DataFrame:
    """Add one decoded struct per kind in ``kinds``, filled where its condition holds.

    Each value is parsed once, whatever its kind and however often the
    structs are used.
    """
    wanted = F.lit(False)
    for condition in kinds.values():
        wanted = wanted | F.coalesce(condition, F.lit(False))
    staged = df.withColumn("_json", once(F.when(wanted, parse_value(F.col(value_col)))))
    structs = [F.when(cond, typed_payload(F.col("_json"), F.col(value_col), kind)).alias(kind) for kind, cond in kinds.items()]
    staged = staged.withColumn("_typed", once(F.struct(*structs))).drop("_json")
    return staged.withColumns({kind: F.col(f"_typed.{kind}") for kind in kinds}).drop("_typed")


def encode_payload(kind: str, money_scale: int = 2) -> Column:
    """JSON text of a typed event row: camelCase fields, nulls kept.

    Amounts keep two decimals (decimal scale), times are ISO-8601 local
    date-times with microseconds.
    """
    fields = []
    for wire, col in WIRE_FIELDS[kind]:
        c = F.col(col)
        if col == "total_amount":
            c = c.cast(f"decimal(18,{money_scale})")
        fields.append(c.alias(wire))
    return F.to_json(
        F.struct(*fields),
        {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"},
    )
