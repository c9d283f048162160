"""Linking the tool calls of conversations with their results.

Calls and results are joined by conversation and call identifier.  A call can
name an earlier one whose result it builds on; steps along these references give
a topological order.  Arguments are checked against the tool's JSON schema, and
call and result are written together as one canonical JSON object: keys in
order, no spaces, and equal numbers as equal text.

Calls or results that are equal in content are copies of the one with the lowest
turn, and are counted.  When different calls have one identifier, the first belongs
to the first result with it, the second to the second, and so on by turns; a
reference to such an identifier means its first call.  Rows without a conversation
or an identifier cannot be linked and stay on their own.  Every different call and
every result without a call gives exactly one row.  Everything runs on Spark SQL
functions; no conversation is gathered in one place.  Empty tables give an empty
result.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citystream.functions.jsonfields import field, has_key, is_object, json_type, parse
from citystream.operators.scan import SUM, running
from citystream.sources.staging import stage

#: Identifiers and the place of a call or result among the different ones that have them.
_KEY = ["conv_id", "call_id", "number"]


def _different(rows: DataFrame, fields: list[str], copies: str) -> DataFrame:
    """Each different row once, with its number among those of its identifier; rows without one stay as they are."""
    whole = F.struct("turn", *fields)
    named = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    content = F.sha2(F.to_json(F.struct(*fields)), 256).alias("_content")
    grouped = (rows.filter(named).groupBy("conv_id", "call_id", content)
               .agg(F.min(whole).alias("_first"), F.count(F.lit(1)).alias(copies))
               .withColumn("_turn", F.coalesce("_first.turn", F.lit(-1)).cast("long")))
    numbered = running(stage(grouped.withColumn("_chunk", F.shiftright("_turn", 16)), copies), ["conv_id", "call_id"], "_chunk",
                       ["_turn", "_content"], {"number": (SUM, F.lit(1))})
    alone = rows.filter(~named).select("conv_id", "call_id", F.lit(1).cast("long").alias("number"), whole.alias("_first"),
                                       F.lit(1).cast("long").alias(copies))
    return numbered.select(*_KEY, "_first", copies).unionByName(alone).select(*_KEY, "_first.*", copies)


def call_steps(calls: DataFrame) -> DataFrame:
    """``conv_id, call_id, number, step``: how many calls lead to each call; null in a circle of references.

    Every round doubles the references followed, so a chain of n calls takes
    log2(n) rounds.  What no round can shorten any more is a circle.
    """
    known = calls.filter("conv_id is not null and call_id is not null").select(*_KEY, "after")
    targets = known.filter("number = 1").select("conv_id", F.col("call_id").alias("after"), F.lit(True).alias("found"))
    steps = stage(known.join(targets, ["conv_id", "after"], "left")
                  .select(*_KEY, F.when(F.col("found"), F.col("after")).alias("next"),
                          F.when(F.col("found"), 1).otherwise(0).alias("step")), "call-steps")
    left = steps.filter("next is not null").count()
    while left:
        ahead = steps.filter("number = 1").select("conv_id", F.col("call_id").alias("next"),
                                                  F.col("next").alias("beyond"), F.col("step").alias("more"))
        steps = stage(steps.join(ahead, ["conv_id", "next"], "left")
                      .select(*_KEY, F.col("beyond").alias("next"),
                              (F.col("step") + F.coalesce("more", F.lit(0))).alias("step")), "call-steps")
        before, left = left, steps.filter("next is not null").count()
        if left == before:
            break
    return steps.select(*_KEY, F.when(F.col("next").isNull(), F.col("step")).alias("step"))


_NUMBER = r"-?[0-9][0-9.eE+-]*"
#: The parts of JSON text without escaped quotes: strings, numbers, and what lies between them.
_PARTS = rf'"[^"]*+"|{_NUMBER}|[^"0-9-]+'
#: Escaped backslashes and quotes, and control characters that JSON text never holds, to stand for them.
_ESCAPED = {"\\\\": "\x01", '\\"': "\x02"}


def canonical_json(value: Column) -> Column:
    """A VARIANT as JSON text that is the same for equal values: keys in order, no spaces, ``1e2`` as ``100``."""
    def written(part: Column) -> Column:
        exact, near = part.try_cast("decimal(38,18)"), part.try_cast("double")
        plain = F.regexp_replace(exact.cast("string"), r"\.?0+$", "")
        number = (F.when(exact == 0, F.when(near == 0, "0").otherwise(near.cast("string")))
                  .when((exact.cast("double") == near) & ~exact.cast("string").contains("E"), plain)
                  .when(part.rlike("^-?[0-9]+$"), part).otherwise(near.cast("string")))
        return F.when(part.rlike(f"^{_NUMBER}$"), number).otherwise(part)

    text = F.to_json(value)
    for escaped, sign in _ESCAPED.items():
        text = F.replace(text, F.lit(escaped), F.lit(sign))
    text = F.array_join(F.transform(F.regexp_extract_all(text, F.lit(_PARTS), F.lit(0)), written), "")
    for escaped, sign in _ESCAPED.items():
        text = F.replace(text, F.lit(sign), F.lit(escaped))
    return text


_NUMERIC = "BIGINT|DOUBLE|FLOAT|DECIMAL.*"
#: Variant types that satisfy a JSON schema type; an integer also has no fraction.
_TYPES = {"string": "STRING", "integer": _NUMERIC, "number": _NUMERIC, "boolean": "BOOLEAN", "array": "ARRAY.*",
          "object": "OBJECT.*", "null": "VOID"}
_CHECKED = {"type", "enum", "properties", "required", "additionalProperties", "items"}
_NOTES = {"title", "description", "default", "examples", "$schema", "$id", "$comment"}


def _schema_errors(value: Column, schema: dict, path: str) -> Column:
    """What breaks a schema in a value that is there, as an array of texts."""
    if unknown := schema.keys() - _CHECKED - _NOTES:
        raise ValueError(f"schema keywords that are not supported: {', '.join(sorted(unknown))}")
    if not isinstance(schema.get("additionalProperties", True), bool) or not isinstance(schema.get("items", {}), dict):
        raise ValueError("additionalProperties must be true or false, and items one schema")
    kind, wrong, errors = json_type(value), F.lit(False), []
    if "type" in schema:
        names = [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        number = F.try_variant_get(value, "$", "double")
        wrong = ~reduce(Column.__or__, [F.regexp_like(kind, F.lit(f"^({_TYPES[name]})$"))
                                        & (F.coalesce(number % 1 == 0, F.lit(False)) if name == "integer" else F.lit(True))
                                        for name in names])
    if "enum" in schema:
        allowed = [canonical_json(F.parse_json(F.lit(json.dumps(one)))) for one in schema["enum"]]
        wrong |= ~canonical_json(value).isin(*allowed)
    errors.append(F.when(wrong, F.array(F.lit(f"wrong: {path}"))))
    is_map = kind.startswith("OBJECT")
    inside = f"{path}." if path else ""
    known = schema.get("properties", {})
    for name in schema.get("required", []):
        errors.append(F.when(is_map & ~has_key(value, name), F.array(F.lit(f"missing: {inside}{name}"))))
    for name, rule in known.items():
        errors.append(F.when(is_map & has_key(value, name), _schema_errors(field(value, name), rule, inside + name)))
    if schema.get("additionalProperties") is False:
        others = F.array_except(F.map_keys(F.try_variant_get(value, "$", "map<string,variant>")),
                                F.array(*map(F.lit, known)).cast("array<string>"))
        errors.append(F.when(is_map, F.transform(others, lambda name: F.concat(F.lit(f"wrong: {inside}"), name))))
    if "items" in schema:
        parts = F.try_variant_get(value, "$", "array<variant>")
        errors.append(F.when(kind.startswith("ARRAY"), F.array_distinct(F.flatten(
            F.transform(parts, lambda part: _schema_errors(part, schema["items"], f"{path}[]"))))))
    return F.concat(*[F.coalesce(error, F.array().cast("array<string>")) for error in errors])


def argument_errors(name: Column, arguments: Column, schemas: dict[str, dict]) -> Column:
    """What is wrong with a call's arguments (JSON text), as an array of short texts.

    ``schemas`` maps tool names to JSON schemas of objects.  They may use ``type``
    (one or several), ``enum``, ``properties``, ``required``, ``additionalProperties``
    (true or false) and ``items``, at any depth; other rules raise an error.
    """
    parsed = parse(arguments)
    errors = F.array(F.lit("unknown tool"))
    for tool, schema in schemas.items():
        errors = F.when(name == tool, F.when(~F.coalesce(is_object(arguments, parsed), F.lit(False)),
                                             F.array(F.lit("arguments are no JSON object")))
                        .otherwise(_schema_errors(parsed, schema, ""))).otherwise(errors)
    return errors


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """Calls with their results, sorted so that each comes after the calls it builds on.

    ``calls`` has ``conv_id, turn, call_id, name, arguments, after``; ``results`` has
    ``conv_id, turn, call_id, content``.  The result has

    - ``status``: ``linked``, ``unanswered`` (no result) or ``orphan`` (no call);
    - ``step`` and ``place``: calls that lead to this one, and a number that grows along the order;
    - ``errors``: faults of the arguments, and ``circular`` references;
    - ``number``: which of the different calls with this identifier it is;
    - ``calls`` and ``results``: copies found; ``message``: the canonical JSON.
    """
    made = _different(calls, ["name", "arguments", "after"], "calls")
    answers = _different(results, ["content"], "results").withColumnRenamed("turn", "answered")
    linked = (made.join(answers.hint("shuffle_hash"), _KEY, "full")
              .join(call_steps(made), _KEY, "left"))
    is_call, is_answered = F.col("calls").isNotNull(), F.col("results").isNotNull()
    circular = is_call & F.col("step").isNull() & F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    # Text that is no JSON stays, as a JSON string.
    arguments = F.coalesce(parse(F.col("arguments")), F.col("arguments").cast("variant"))
    def quoted(name: str) -> Column:
        return F.coalesce(canonical_json(F.col(name).cast("string").cast("variant")), F.lit("null"))

    message = F.concat(F.lit('{"arguments":'), F.coalesce(canonical_json(arguments), F.lit("null")), F.lit(',"id":'), quoted("call_id"),
                       F.lit(',"name":'), quoted("name"), F.lit(',"result":'), quoted("content"), F.lit("}"))
    errors = F.when(is_call, argument_errors(F.col("name"), F.col("arguments"), schemas)).otherwise(F.array())
    order = ["conv_id", "step", "turn", "call_id", "number"]
    return (linked.select(
        *_KEY, F.coalesce("turn", "answered").alias("turn"), "answered", "name", "step",
        F.when(is_call & is_answered, "linked").when(is_call, "unanswered").otherwise("orphan").alias("status"),
        F.when(circular, F.array_append(errors, F.lit("circular"))).otherwise(errors).alias("errors"),
        F.coalesce("calls", F.lit(0)).alias("calls"), F.coalesce("results", F.lit(0)).alias("results"),
        message.alias("message"))
        .repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("place", F.monotonically_increasing_id()))
