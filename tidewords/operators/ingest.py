"""Parsing raw JSON post lines into typed posts, with a reject table.

A line is accepted when, apart from surrounding JSON white space, it is one
JSON object with an integer ``id``, a ``user`` object with an integer ``id``,
a ``created_at`` string in ISO 8601 with a zone, and every other post field
absent, null or of its declared type. Unknown fields are ignored. Anything
else is rejected with a reason, and the job carries on.

Parsing is one ``from_json`` per line in permissive mode: a field of the
wrong type marks the line as corrupt instead of failing the job. The JSON
reader turns a number or boolean found where a string belongs into its text,
so string fields are also checked on the line parsed as a variant, whose
``schema_of_variant`` names each value's JSON type. All checks are column
expressions, so accepted and rejected rows come out of the same narrow stage
without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewords import schemas

CORRUPT = "_corrupt_record"

# The post schema as parsed: created_at stays text until its form is checked.
PARSE_SCHEMA = T.StructType(
    [T.StructField(f.name, T.StringType() if f.name == "created_at" else f.dataType)
     for f in schemas.POST.fields] + [T.StructField(CORRUPT, T.StringType())])

# ISO 8601 date and time with a zone: Z or an offset such as +01:00.
ISO_WITH_ZONE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"

# String fields of a post: at the top level, inside objects, inside array elements.
STRING_PATHS = ["$.text", "$.source", "$.user.screen_name", "$.place.country_code",
                "$.place.full_name"]
ARRAY_STRING_FIELDS = [("hashtags", "text"), ("urls", "url"), ("urls", "expanded_url")]

# JSON types a string field may hold: a string, a null, or nothing at all.
STRING_TYPES = ("STRING", "VOID", "")


def _is_text(value: str) -> str:
    """SQL: whether a variant is a string, a null or missing."""
    return f"coalesce(schema_of_variant({value}), '') IN {STRING_TYPES}"


def _strings_are_strings() -> Column:
    """True when every string field of the line (parsed as the variant
    ``__v``) is a string or null."""
    checks = [_is_text(f"variant_get(__v, '{path}')") for path in STRING_PATHS]
    checks += [f"coalesce(forall(try_variant_get(__v, '$.{field}', 'array<variant>'), "
               f"e -> {_is_text(f"variant_get(e, '$.{key}')")}), true)"
               for field, key in ARRAY_STRING_FIELDS]
    return F.expr(" AND ".join(checks))


def _one_json_value(value: Column) -> Column:
    """True when the text is exactly one value of standard JSON, without repeated keys.

    As the only element of a list it must leave no room for a second one; a JSON reader
    alone would take the first object of a line and forget the rest.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), value, F.lit("]")))
    return listed.isNotNull() & F.variant_get(listed, "$[1]", "variant").isNull()


REJECT_SCHEMA = T.StructType([
    T.StructField("value", T.StringType()),
    T.StructField("reason", T.StringType()),
])


def _trimmed(value: Column) -> Column:
    return F.regexp_replace(value, r"^[ \t\n\r]+|[ \t\n\r]+$", "")


def parse_lines(raw: DataFrame, value_col: str = "value") -> DataFrame:
    """Every input line with its parsed post ``p``, typed ``created_at`` and
    the rejection ``reason`` (null when accepted)."""
    trimmed = _trimmed(F.col(value_col))
    parsed = raw.select(
        F.col(value_col).alias("value"), trimmed.alias("__t"),
        F.from_json(F.col(value_col), PARSE_SCHEMA,
                    {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}).alias("p"),
        F.expr(f"try_parse_json({value_col})").alias("__v"))
    created = F.col("p.created_at")
    ts = F.expr("try_cast(p.created_at AS timestamp)")
    reason = (F.when(F.col("value").isNull() | (F.col("__t") == ""), F.lit("empty line"))
              .when(~(F.col("__t").startswith("{") & F.col("__t").endswith("}")),
                    F.lit("not one JSON object"))
              .when(~_one_json_value(F.col("value")), F.lit("not one standard JSON object"))
              .when(F.col("p").isNull() | F.col(f"p.{CORRUPT}").isNotNull(),
                    F.lit("malformed JSON or a field of the wrong type"))
              .when(~_strings_are_strings(), F.lit("a string field holds another JSON type"))
              .when(F.col("p.id").isNull(), F.lit("missing integer id"))
              .when(F.col("p.user").isNull() | F.col("p.user.id").isNull(),
                    F.lit("missing user object with an integer id"))
              .when(created.isNull() | ~created.rlike(ISO_WITH_ZONE) | ts.isNull(),
                    F.lit("created_at is not ISO 8601 with a zone")))
    return parsed.select("value", "p", ts.alias("__created_at"), reason.alias("reason"))


def accepted_posts(parsed: DataFrame) -> DataFrame:
    """The accepted lines as typed posts, in the post schema's column order."""
    ok = parsed.where(F.col("reason").isNull())
    cols = [F.col("__created_at").alias("created_at") if f.name == "created_at"
            else F.col(f"p.{f.name}").alias(f.name) for f in schemas.POST.fields]
    return ok.select(*cols)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """``value, reason`` of every rejected line."""
    return parsed.where(F.col("reason").isNotNull()).select("value", "reason")
