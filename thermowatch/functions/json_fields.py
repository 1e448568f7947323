"""Strict, single-pass decoding of JSON message payloads into typed columns.

Spark's ``from_json`` is lenient in ways that matter for telemetry: it reads
the first object of ``{..}{..}`` and ignores trailing text, turns a number in
a string field into its text, and reads the string ``"NaN"`` as a double.  The
payload rules here are stricter, so decoding works in two layers that both
stay inside the JVM:

* The text is wrapped as ``{"r":[<text>],"~end":1}`` and parsed once.  Any
  text that is not exactly one JSON value fails that parse, anything but one
  object in the array is rejected, and the sentinel key after the text must
  belong to the same root object, so glued objects, trailing junk (even junk
  after a ``]}``), arrays, scalars and empty text are all caught.  Unknown keys are skipped by the parser without
  being materialised, which keeps long free-text fields cheap.
* Each wanted key is parsed as ``VARIANT``, which keeps the JSON token type.
  The field is then accepted only if its type matches (integer, number,
  string, object); otherwise it becomes null and the row is flagged corrupt.

A null message (a tombstone) decodes to null fields and is not corrupt; bytes
that are not valid UTF-8 make the whole row corrupt.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# JSON parse options: strict quoting; NaN and Infinity tokens are accepted and
# later read as null without marking the row corrupt.
_PARSE_OPTIONS = {"allowSingleQuotes": "false", "mode": "PERMISSIVE"}

INT = "int"
NUMBER = "number"
STRING = "string"


@dataclass(frozen=True)
class ObjectOf:
    """An object-typed field whose named members are all strings."""

    members: tuple[str, ...]


def payload_text(value: Column) -> Column:
    """Binary message value as text (bytes are not validated here)."""
    return value.cast("string")


def display_text(value: Column) -> Column:
    """Binary value as UTF-8 text, invalid byte sequences replaced by U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


# Sentinel key written after the payload inside the wrapper object.
_END_KEY = "~end"


def _wrapped_parse(value: Column, names: list[str]) -> Column:
    schema = ("r ARRAY<STRUCT<" + ", ".join(f"`{n}`: VARIANT" for n in names) + f">>, `{_END_KEY}` INT")
    text = F.concat(F.lit('{"r":['), payload_text(value), F.lit(f'],"{_END_KEY}":1}}'))
    return F.from_json(text, schema, _PARSE_OPTIONS)


def _closes_early(value: Column) -> Column:
    """Whether the payload ends the array that :func:`_wrapped_parse` puts around it.

    Such a payload holds a ``]`` and no longer parses as a plain member.
    """
    text = payload_text(value)
    member = F.from_json(F.concat(F.lit('{"r":'), text, F.lit(f',"{_END_KEY}":1}}')), f"r VARIANT, `{_END_KEY}` INT",
                         _PARSE_OPTIONS)
    return F.when(text.contains("]"), ~F.coalesce(member.getField(_END_KEY) == F.lit(1), F.lit(False))).otherwise(False)


def _extract(v: Column, t: Column, kind) -> tuple[Column, Column]:
    """(raw typed value, type-ok flag) of a VARIANT field ``v`` whose type text is ``t``."""
    if kind == INT:
        ok = t == F.lit("BIGINT")
        return F.when(ok, F.try_variant_get(v, "$", "int")), ok
    if kind == NUMBER:
        ok = t.isin("BIGINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")
        return F.when(ok, F.try_variant_get(v, "$", "double")), ok
    if kind == STRING:
        ok = t == F.lit("STRING")
        return F.when(ok, F.variant_get(v, "$", "string")), ok
    if isinstance(kind, ObjectOf):
        ok = t.startswith("OBJECT")
        parts = []
        for member in kind.members:
            mv = F.try_variant_get(v, f"$.{member}", "variant")
            mt = F.schema_of_variant(mv)
            parts.append(F.when(mt == F.lit("STRING"), F.variant_get(mv, "$", "string")).alias(member))
            parts.append((mv.isNotNull() & (mt != F.lit("VOID")) & (mt != F.lit("STRING"))).alias(f"{member}__bad"))
        return F.when(ok, F.struct(*parts)), ok
    raise ValueError(f"unknown field kind {kind!r}")


def _finish(raw: Column, present: Column, ok: Column, kind) -> tuple[Column, Column]:
    """(final value, wrong-type flag) from the extracted raw value."""
    if kind == INT:
        return raw, present & raw.isNull()
    if kind == NUMBER:
        # NaN and +/-Infinity carry no reading: null, but not corrupt.
        finite = ~F.isnan(raw) & (F.abs(raw) != F.lit(float("inf")))
        return F.when(finite, raw), present & ~ok
    if kind == STRING:
        return raw, present & ~ok
    members = [raw.getField(m).alias(m) for m in kind.members]
    member_bad = F.lit(False)
    for m in kind.members:
        member_bad = member_bad | F.coalesce(raw.getField(f"{m}__bad"), F.lit(False))
    return F.when(raw.isNotNull(), F.struct(*members)), (present & ~ok) | (ok & member_bad)


def fence(df: DataFrame, columns: list[str]) -> DataFrame:
    """Keep later filters from being evaluated by re-running the decode.

    Catalyst pushes a filter on a decoded column (say ``event_time IS NOT
    NULL``) below the projections that compute it by substituting their
    expressions, which would re-parse the payload once per reference.  The
    decoded ``columns`` are therefore emitted through a one-element ``inline``,
    a generator that such filters cannot cross, so the parse below it runs once
    per row.  Other columns pass beside the generator, so unused ones are still
    pruned from the scan.
    """
    others = [c for c in df.columns if c not in columns]
    fenced = df.select(*others, F.inline(F.array(F.struct(*[F.col(c) for c in columns]))))
    return fenced.select(*df.columns)


def with_json_shapes(df: DataFrame, value: str, shapes: dict[str, dict[str, object]],
                     not_object: str | None = None) -> DataFrame:
    """Decode several payload shapes (tag -> fields) from one parse of ``value``.

    The payload is parsed once against the union of all shapes' keys; each
    shape then checks only its own keys, so a key that belongs to another shape
    is ignored like any unknown key.  For each shape ``tag`` the result gains
    ``{tag}_{name}`` typed columns and a ``{tag}_corrupt`` flag.  ``not_object``
    names a column that is true for payloads that are no JSON object at all.

    The work is staged in separate projections (parse, object test, token
    types, extraction, clean-up) so that every expensive expression runs once
    per row.
    """
    names: list[str] = []
    kinds: dict[str, object] = {}
    for fields in shapes.values():
        for n, k in fields.items():
            if n not in names:
                names.append(n)
                kinds[n] = k
            elif kinds[n] != k:
                raise ValueError(f"field {n!r} has two kinds")
    raw = F.col(value)
    s0 = df.withColumns({"__wrap": _wrapped_parse(raw, names), "__early": _closes_early(raw)})
    arr = F.col("__wrap").getField("r")
    one_object = ((F.size(arr) == 1) & arr.getItem(0).isNotNull()
                  & (F.col("__wrap").getField(_END_KEY) == F.lit(1)) & ~F.col("__early"))
    s1 = s0.withColumns({
        "__obj": F.when(one_object, arr.getItem(0)),
        "__not_object": raw.isNotNull() & (~F.coalesce(one_object, F.lit(False))
                                           | ~F.is_valid_utf8(payload_text(raw))),
    }).drop("__wrap", "__early")
    obj = F.col("__obj")
    s2 = s1.withColumns({f"__t_{n}": F.schema_of_variant(obj.getField(n)) for n in names})
    extracted = {}
    for n in names:
        t = F.col(f"__t_{n}")
        val, ok = _extract(obj.getField(n), t, kinds[n])
        extracted[f"__v_{n}"] = val
        extracted[f"__ok_{n}"] = ok
        extracted[f"__p_{n}"] = obj.getField(n).isNotNull() & (t != F.lit("VOID"))
    s3 = s2.withColumns(extracted)
    final, bad = {}, {}
    for n in names:
        val, wrong = _finish(F.col(f"__v_{n}"), F.col(f"__p_{n}"), F.col(f"__ok_{n}"), kinds[n])
        final[n] = F.when(~F.col("__not_object"), val)
        bad[n] = F.coalesce(wrong, F.lit(False))
    typed = {}
    for tag, fields in shapes.items():
        wrong = F.lit(False)
        for n in fields:
            typed[f"{tag}_{n}"] = final[n]
            wrong = wrong | bad[n]
        typed[f"{tag}_corrupt"] = (F.when(raw.isNull(), F.lit(False))
                                   .otherwise(F.col("__not_object") | wrong))
    if not_object:
        typed[not_object] = F.col("__not_object")
    helpers = ["__obj", "__not_object"] + [f"__{k}_{n}" for n in names for k in ("t", "v", "ok", "p")]
    return fence(s3.withColumns(typed).drop(*helpers), list(typed))


def with_json_fields(df: DataFrame, value: str, fields: dict[str, object],
                     corrupt: str = "corrupt", out_prefix: str = "", not_object: str | None = None) -> DataFrame:
    """Add typed columns for ``fields`` (name -> kind) decoded from ``value``.

    The payload is parsed once per row; the per-field type checks run in later
    projections over the parsed struct, so the parse is never repeated.  Adds
    one column per field, named ``out_prefix + name``, plus the boolean
    ``corrupt`` column and, if named, ``not_object``.
    """
    out = with_json_shapes(df, value, {"__s": fields}, not_object)
    renames = {f"__s_{n}": out_prefix + n for n in fields}
    renames["__s_corrupt"] = corrupt
    return out.withColumnsRenamed(renames)
