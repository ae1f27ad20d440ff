"""Canonical JSON text built from column expressions.

Scenario banks are fingerprinted over compact, key-sorted JSON in which every character outside
printable ASCII is written as a ``\\uXXXX`` escape and doubles take their shortest round-trip
form with ``.0`` when whole (``12.5``, ``100.0``, ``1e+16``).  Spark's ``to_json`` differs on each
of these points, so the text is assembled here from native string functions.  Text whose keys aren't
known beforehand, such as a bank's file, is rewritten by a small pandas function instead.
"""

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def json_string(c: Column) -> Column:
    """A JSON string literal with ASCII-only escapes; NULL gives ``null``."""
    chars = F.regexp_extract_all(c, F.lit("(?s)."), 0)

    def esc(ch: Column) -> Column:
        unicode_escape = F.regexp_replace(F.lower(F.hex(F.encode(ch, "UTF-16BE"))), "(.{4})", r"\\u$1")
        return (F.when(ch == '"', F.lit('\\"'))
                .when(ch == "\\", F.lit("\\\\"))
                .when(ch == "\n", F.lit("\\n"))
                .when(ch == "\r", F.lit("\\r"))
                .when(ch == "\t", F.lit("\\t"))
                .when(ch == "\b", F.lit("\\b"))
                .when(ch == "\f", F.lit("\\f"))
                .when(ch.rlike("^[ -~]$"), ch)
                .otherwise(unicode_escape))

    body = F.array_join(F.transform(chars, esc), "")
    return F.when(c.isNull(), F.lit("null")).otherwise(F.concat(F.lit('"'), body, F.lit('"')))


def json_double(c: Column) -> Column:
    """A double in shortest round-trip form, written the way Python's ``repr`` writes it."""
    a = F.abs(c)
    text = a.cast("string")
    has_exp = F.instr(text, "E") > 0
    mant = F.substring_index(text, "E", 1)
    exp = F.substring_index(text, "E", -1).cast("int")
    digits = F.regexp_replace(F.regexp_replace(mant, r"\.", ""), "0+$", "")
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    n = F.length(digits)
    int_part = F.rpad(F.substring(digits, 1, exp + 1), exp + 1, "0")
    # Plain notation for 1e-4 <= |x| < 1e16, scientific otherwise.
    plain_pos = F.concat(int_part, F.lit("."),
                         F.when(n > exp + 1, F.substring(digits, exp + 2, F.lit(10000)))
                         .otherwise(F.lit("0")))
    plain_neg = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    sci = F.concat(F.substring(digits, 1, 1),
                   F.when(n > 1, F.concat(F.lit("."), F.substring(digits, 2, 10000))).otherwise(F.lit("")),
                   F.lit("e"), F.when(exp < 0, F.lit("-")).otherwise(F.lit("+")),
                   F.lpad(F.abs(exp).cast("string"), 2, "0"))
    converted = (F.when((exp >= 0) & (exp < 16), plain_pos)
                 .when((exp >= -4) & (exp < 0), plain_neg)
                 .otherwise(sci))
    magnitude = F.when(has_exp, converted).otherwise(text)
    signed = F.concat(F.when(c < 0, F.lit("-")).otherwise(F.lit("")), magnitude)
    return (F.when(c.isNull(), F.lit("null"))
            .when(F.isnan(c), F.lit("NaN"))
            .when(c == float("inf"), F.lit("Infinity"))
            .when(c == float("-inf"), F.lit("-Infinity"))
            .otherwise(signed))


def json_int(c: Column) -> Column:
    return F.when(c.isNull(), F.lit("null")).otherwise(c.cast("string"))


def json_bool(c: Column) -> Column:
    return F.when(c.isNull(), F.lit("null")).when(c, F.lit("true")).otherwise(F.lit("false"))


def json_string_list(c: Column) -> Column:
    return F.when(c.isNull(), F.lit("null")).otherwise(
        F.concat(F.lit("["), F.array_join(F.transform(c, json_string), ","), F.lit("]")))


def json_object(fields: dict[str, Column]) -> Column:
    """A compact JSON object with keys in sorted order; values are already JSON text."""
    parts = []
    for i, key in enumerate(sorted(fields)):
        sep = "," if i else ""
        parts.append(F.lit(f'{sep}"{key}":'))
        parts.append(fields[key])
    return F.concat(F.lit("{"), *parts, F.lit("}"))


@F.pandas_udf(StringType())
def canonical_json(text: pd.Series) -> pd.Series:
    """Any JSON text rewritten compactly with sorted keys and ASCII escapes; NULL unless it is JSON."""
    def rewritten(value: str | None) -> str | None:
        try:
            return json.dumps(json.loads(value), sort_keys=True, separators=(",", ":"))
        except (TypeError, ValueError, RecursionError):
            return None

    return text.map(rewritten)
