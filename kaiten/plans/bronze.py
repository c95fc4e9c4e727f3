"""Bronze layer: typed, lightly validated copies of the exports.

Load rules, applied row by row so the load needs no shuffle:

* in every text column the null spellings ``''`` and ``'null'`` become NULL
  (exact match; ``'NULL'`` stays text);
* JSON text columns are parsed into VARIANT values; a non-NULL value that is
  not valid JSON rejects its whole row;
* calendar text values longer than their limit, or integers with more digits
  than allowed, reject the row;
* nothing is trimmed, recased or deduplicated.

A rejected row keeps the reason of its first failing column in schema order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kaiten.functions.columns import null_tokens
from kaiten.schemas import DEFAULT_NULL_TOKENS, DIGIT_LIMITS, JSON_COLUMNS, TEXT_LIMITS, schema_of

REASON = "_reject_reason"


def json_value(rows: DataFrame, text: Column) -> Column:
    """The text as a VARIANT value; NULL unless it is one whole valid JSON value.

    A repeated key is valid, and its last value counts; the session is told so here.
    """
    rows.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser stops after the first value; text behind it breaks a list or an object around it.
    alone = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull() & F.try_parse_json(
        F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()
    return F.when(alone, F.try_parse_json(text))


def tag_rows(raw: DataFrame, table: str, tokens: tuple[str, ...] = DEFAULT_NULL_TOKENS,
             prior_reason: Column | None = None, parse_json: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """The export with load rules applied and a ``_reject_reason`` column (NULL = loads).

    ``prior_reason`` is a reason found earlier (e.g. by a file reader); it wins.
    With ``parse_json=False`` JSON columns are validated but kept as text. Columns in
    ``keep`` are passed on as they are.
    """
    schema = schema_of(table)
    json_cols = set(JSON_COLUMNS.get(table, ()))
    text_limits = TEXT_LIMITS.get(table, {})
    digit_limits = DIGIT_LIMITS.get(table, {})
    cols: list[Column] = []
    checks: list[Column] = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            c = null_tokens(c, tokens)
        if f.name in json_cols:
            parsed = json_value(raw, c)
            checks.append(F.when(c.isNotNull() & parsed.isNull(), F.lit(f"invalid_json:{f.name}")))
            c = parsed if parse_json else c
        elif f.name in text_limits:
            checks.append(F.when(F.length(c) > text_limits[f.name], F.lit(f"too_long:{f.name}")))
        elif f.name in digit_limits:
            checks.append(F.when(F.abs(c) >= 10 ** digit_limits[f.name], F.lit(f"too_long:{f.name}")))
        cols.append(c.alias(f.name))
    if prior_reason is not None:
        checks.insert(0, prior_reason)
    reason = F.coalesce(*checks) if len(checks) > 1 else (checks[0] if checks else F.lit(None))
    return raw.select(*cols, *keep, reason.cast("string").alias(REASON))


def bronze_form(raw: DataFrame, table: str, tokens: tuple[str, ...] = DEFAULT_NULL_TOKENS) -> DataFrame:
    """The rows of the export that load, typed as the bronze table."""
    return loaded_rows(tag_rows(raw, table, tokens))


def loaded_rows(tagged: DataFrame) -> DataFrame:
    return tagged.where(F.col(REASON).isNull()).drop(REASON)


def first_value_text(df: DataFrame, table: str) -> Column:
    first = schema_of(table).fields[0]
    c = F.col(first.name)
    if isinstance(first.dataType, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def rejected_rows(tagged: DataFrame, table: str) -> DataFrame:
    """``table_name, first_value, reason`` for each rejected row of a tagged export."""
    return tagged.where(F.col(REASON).isNotNull()).select(
        F.lit(table).alias("table_name"),
        first_value_text(tagged, table).alias("first_value"),
        F.col(REASON).alias("reason"),
    )
