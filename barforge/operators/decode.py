"""Decode quote payloads (JSON text) into typed quote fields without raising.

The payload is parsed once with `from_json` into a struct of VARIANT fields, so
each field keeps its JSON token type. The lenient coercions of the producer's
JSON mapper are then applied per field with built-in expressions:

* string fields take a JSON string as is, or a number as its text;
* prices take a JSON number, or a string holding a decimal number, NaN,
  Infinity or -Infinity; absent or null is 0.0;
* volume takes a JSON integer, a JSON number truncated toward zero, or a
  string holding an integer; absent or null is 0.

Any other token (boolean, object, array, other strings), invalid JSON, a
non-object, or the literal null makes the payload undecodable. Text after the
object is ignored, and a repeated field keeps its last value.

Most payloads need no coercion: one flat object that has every field, in order and with its
declared type. Their quotation marks are always at the same count, so they are cut there and
cast; only the others are parsed as JSON and go through VARIANT.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barforge import schemas
from barforge.functions.numbers import DECIMAL_TEXT, INTEGER_TEXT

_CORRUPT = "_corrupt_payload"
_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
_VARIANT_SCHEMA = ("struct<" + ",".join(f"`{f}`:variant" for f in schemas.QUOTE_FIELDS)
                   + f",`{_CORRUPT}`:string>")
# An object of all fields in their declared order: strings without escapes, unsigned decimal prices and a whole volume.
_PLAIN_TOKENS = (dict.fromkeys(schemas.STRING_QUOTE_FIELDS, r'"[^"\\\x00-\x1F]*+"')
                 | dict.fromkeys(schemas.PRICE_FIELDS, r"(?:0|[1-9][0-9]{0,14}+)(?:\.[0-9]{1,15}+)?+")
                 | {"volume": r"(?:0|[1-9][0-9]{0,17}+)"})
_PLAIN_OBJECT = r"\A\{" + ",".join(f'"{f}":{_PLAIN_TOKENS[f]}' for f in schemas.QUOTE_FIELDS) + r"\}\z"
# A JSON string, and an object or array that holds no other (strings before it are kept as group 1).
_STRING = r'"(?:[^"\\]|\\.)*+"'
_INNERMOST = rf'({_STRING})|[{{\[](?:[^{{}}\[\]"]|{_STRING})*+[}}\]]'
# The JSON literal null, optionally followed by other text (which the mapper ignores).
_NULL_LITERAL = r"^[ \t\r\n]*null(?![\p{javaJavaIdentifierPart}])"
# Special double values accepted inside JSON strings.
_SPECIAL_DOUBLE = r"\A(NaN|Infinity|-Infinity)\z"


def _is_number(t: Column) -> Column:
    return t.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE") | t.startswith("DECIMAL")


def _own_fields(payload: Column) -> Column:
    """The inside of a payload's object without its nested objects and arrays, innermost taken out first."""
    inside = F.regexp_replace(payload, r"\A[^{]*+\{", "")
    openings = F.length(inside) - F.length(F.translate(inside, "{[", ""))
    flat = F.aggregate(F.sequence(F.lit(0), openings), inside, lambda text, _: F.regexp_replace(text, _INNERMOST, "$1"))
    return F.regexp_extract(flat, rf'\A(?:[^"}}]|{_STRING})*+', 0)


def _number_text(v: Column, payload: Column, name: str) -> Column:
    """A number token as the payload spells it: the last one of the object's own field."""
    spelled = F.regexp_extract_all(
        _own_fields(payload), F.lit(rf'"{name}"[ \t\r\n]*:[ \t\r\n]*(-?[0-9][0-9.eE+-]*)'), F.lit(1))
    return F.coalesce(F.get(spelled, F.size(spelled) - 1), v.cast("string"))


def _string_field(v: Column, t: Column, payload: Column, name: str):
    """(value, ok) of a string field; `t` is the token's variant type."""
    number = _is_number(t)
    value = F.when(t == "STRING", F.try_variant_get(v, "$", "string")).when(number, _number_text(v, payload, name))
    ok = t.isNull() | (t == "VOID") | (t == "STRING") | number
    return value, ok


def _price_field(v: Column, t: Column):
    """(value, ok) of a price field."""
    text = F.try_variant_get(v, "$", "string")
    text_ok = (t == "STRING") & (text.rlike(DECIMAL_TEXT) | text.rlike(_SPECIAL_DOUBLE))
    value = (F.when(t.isNull() | (t == "VOID"), F.lit(0.0))
             .when(_is_number(t), F.try_variant_get(v, "$", "double"))
             .when(text_ok, text.try_cast("double")))
    return value, value.isNotNull()


def _volume_field(v: Column, t: Column):
    """(value, ok) of the volume field; fractions truncate toward zero."""
    text = F.try_variant_get(v, "$", "string")
    value = (F.when(t.isNull() | (t == "VOID"), F.lit(0).cast("long"))
             .when(_is_number(t), F.try_variant_get(v, "$", "bigint"))
             .when((t == "STRING") & text.rlike(INTEGER_TEXT), text.try_cast("long")))
    return value, value.isNotNull()


def _plain_values(parts: Column) -> dict[str, Column]:
    """The ten typed values of a plain object that is cut at its quotation marks."""
    values, at = {}, 2  # the text after the first field's name
    for name in schemas.QUOTE_FIELDS:
        if name in schemas.STRING_QUOTE_FIELDS:
            values[name], at = F.get(parts, F.lit(at + 1)), at + 4
        else:
            values[name], at = F.translate(F.get(parts, F.lit(at)), ":,}", "").try_cast("long" if name == "volume" else "double"), at + 2
    return values


def materialize(df: DataFrame, columns: dict) -> DataFrame:
    """Compute `columns` once per row and expose them as plain columns.

    The values pass through a one-element generator. Catalyst does not inline a
    generator's output into later filters and projections, so a predicate on a
    decoded field reads the computed value instead of repeating the JSON parse.
    Spark interprets a generator's own expressions, so a projection before it,
    which is compiled, computes the values.
    """
    keep = [c for c in df.columns if c not in columns]
    computed = df.select(*keep, *[expr.alias(name) for name, expr in columns.items()])
    return computed.select(*keep, F.inline(F.array(F.struct(*columns))))


def object_entries(payload: Column) -> Column:
    """(key, value) of an object's own fields as VARIANT, in order and with repeated names."""
    return F.map_entries(F.from_json(payload, "map<string,variant>", _JSON_OPTIONS))


def object_types(records: DataFrame, value_col: str = "value") -> DataFrame:
    """Records that hold one JSON object, with `fields`: the name and JSON type of each of its own fields.

    A repeated name has its last value's type.
    """
    parsed = materialize(records, {"_j": F.from_json(F.col(value_col), _VARIANT_SCHEMA, _JSON_OPTIONS)}).where(
        F.col("_j").isNotNull() & F.col(f"_j.{_CORRUPT}").isNull() & ~F.coalesce(F.col(value_col).rlike(_NULL_LITERAL), F.lit(False)))
    e = F.col("_entries")
    entries = materialize(parsed.drop("_j"), {"_entries": object_entries(F.col(value_col))})

    def kind(v: Column) -> Column:
        t = F.coalesce(F.schema_of_variant(v), F.lit("VOID"))
        return (F.when(t == "STRING", "string").when(_is_number(t), "number").when(t == "BOOLEAN", "boolean")
                .when(t == "VOID", "null").when(t.startswith("ARRAY"), "array").otherwise("object"))

    last = F.filter(e, lambda x, i: ~F.exists(F.slice(e, i + 2, F.size(e)), lambda y: y["key"] == x["key"]))
    return entries.withColumn("fields", F.transform(last, lambda x: F.struct(x["key"].alias("field"), kind(x["value"]).alias("type")))) \
        .drop("_entries")


def _any_case(payload: Column, parsed: Column) -> Column:
    """The parsed fields, where a name that differs only in ASCII case stands in for an absent one."""
    entries = object_entries(payload)

    def chosen(name: str) -> Column:
        own = F.filter(entries, lambda e: e["key"] == name)
        alike = F.filter(entries, lambda e: F.translate(e["key"], ascii_uppercase, ascii_lowercase) == name)
        found = F.when(F.size(own) > 0, own).otherwise(alike)
        return F.get(found, F.size(found) - 1)["value"].alias(name)

    return F.when(parsed.isNotNull(), F.struct(*[chosen(f) for f in schemas.QUOTE_FIELDS], parsed[_CORRUPT].alias(_CORRUPT)))


def with_decoded_payload(records: DataFrame, value_col: str = "value", any_case: bool = False) -> DataFrame:
    """Add the ten quote fields (null when undecodable), `decoded` and `null_literal`.

    Plain payloads are cut into typed values. Others take four steps, each computed once
    per row: parse, token types, typed values, then the verdict from the values and types.
    With `any_case`, field names may differ from the declared ones in ASCII case.
    """
    payload, parts, j, t = F.col(value_col), F.col("_parts"), F.col("_j"), F.col("_t")
    cut = materialize(records, {"_parts": F.when(payload.rlike(_PLAIN_OBJECT), F.split(payload, '"'))})
    parsed = materialize(cut, {"_j": F.when(parts.isNull(), F.from_json(payload, _VARIANT_SCHEMA, _JSON_OPTIONS))})
    if any_case:
        parsed = materialize(parsed, {"_j": _any_case(payload, j)})
    typed = materialize(parsed, {"_t": F.when(parts.isNull(), F.struct(
        *[F.schema_of_variant(j[n]).alias(n) for n in schemas.QUOTE_FIELDS]))})
    plain, values, all_ok = _plain_values(parts), {}, F.lit(True)
    for name in schemas.QUOTE_FIELDS:
        if name in schemas.STRING_QUOTE_FIELDS:
            value, ok = _string_field(j[name], t[name], payload, name)
        else:
            value, _ = (_volume_field if name == "volume" else _price_field)(j[name], t[name])
            ok = F.col(f"_v_{name}").isNotNull()
        values[f"_v_{name}"] = F.when(parts.isNotNull(), plain[name]).otherwise(value)
        all_ok = all_ok & ok
    valued = materialize(typed, values)
    verdict = materialize(valued, {
        "decoded": parts.isNotNull() | F.coalesce(j.isNotNull() & j[_CORRUPT].isNull() & all_ok, F.lit(False)),
        "null_literal": parts.isNull() & F.coalesce(payload.rlike(_NULL_LITERAL), F.lit(False)),
    })
    return verdict.select(*[c for c in verdict.columns if c not in ("_parts", "_j", "_t") and not c.startswith("_v_")],
                          *[F.when(F.col("decoded"), F.col(f"_v_{n}")).alias(n) for n in schemas.QUOTE_FIELDS])


def decode_quotes(records: DataFrame) -> DataFrame:
    """One row per record whose payload decodes: seq plus the ten quote fields."""
    d = with_decoded_payload(records)
    return d.where(F.col("decoded")).select("seq", *schemas.QUOTE_FIELDS)
