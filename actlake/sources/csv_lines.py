"""Parsing raw CSV lines with Spark column expressions.

Backfill shards arrive as lines with their file (shard) and line number; line 0
of every shard is its header, and headers differ between shards.  Each data
line is split by commas outside double quotes, bound to columns by its shard's
header names and parsed into typed values.  Everything runs JVM-side, so the
work spreads over all lines with no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from actlake.schema import EVENT_COLUMNS

# A comma splits fields only when an even number of double quotes follows it.
CSV_FIELD_SPLIT = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'

TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}( UTC)?\z"
INT_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

INT_FIELDS = ("product_id", "user_id")
BIGINT_FIELDS = ("category_id",)
DOUBLE_FIELDS = ("price",)


def _unquote(tok: Column) -> Column:
    quoted = tok.startswith('"') & tok.endswith('"') & (F.length(tok) >= 2)
    inner = F.regexp_replace(F.substring(tok, F.lit(2), F.length(tok) - 2), '""', '"')
    return F.when(quoted, inner).otherwise(tok)


def has_unclosed_quote(line: Column) -> Column:
    return (F.length(line) - F.length(F.regexp_replace(line, '"', ""))) % 2 == 1


def split_csv_fields(line: Column) -> Column:
    """The unquoted fields of one CSV line, as an array of strings.

    A quote that never closes runs to the end of the line, as in common CSV
    parsers; such lines are reported as damaged by :func:`parse_bound_lines`.
    """
    closed = F.when(has_unclosed_quote(line), F.concat(line, F.lit('"'))).otherwise(line)
    quoted = F.transform(F.split(closed, CSV_FIELD_SPLIT, -1), _unquote)
    # Most lines hold no quote at all; a plain split avoids the look-ahead scan.
    return F.when(F.instr(line, '"') == 0, F.split(line, ",", -1)).otherwise(quoted)


def parse_time_text(text: Column) -> Column:
    """A UTC instant from 'yyyy-MM-dd HH:mm:ss' with an optional ' UTC'; NULL otherwise."""
    bare = F.regexp_replace(text, " UTC$", "")
    parsed = F.try_to_timestamp(F.concat(bare, F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss Z"))
    return F.when(text.rlike(TIME_TEXT), parsed)


def parse_int_text(text: Column, kind: str) -> Column:
    """An integer of type ``kind`` ('int' or 'bigint'); NULL for other text or out of range."""
    return F.when(text.rlike(INT_TEXT), text.try_cast(kind))


def parse_double_text(text: Column) -> Column:
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def _typed(name: str, text: Column) -> Column:
    if name == "event_time":
        return parse_time_text(text)
    if name in INT_FIELDS:
        return parse_int_text(text, "int")
    if name in BIGINT_FIELDS:
        return parse_int_text(text, "bigint")
    if name in DOUBLE_FIELDS:
        return parse_double_text(text)
    return text


def bind_to_headers(lines: DataFrame) -> DataFrame:
    """Attach each data line's fields and its shard's header names.

    Returns period, shard, line_no, line, ``fields`` (array of field texts,
    empty fields as NULL) and ``header`` (array of column names).
    """
    headers = lines.where(F.col("line_no") == 0).select(
        "shard", split_csv_fields(F.col("line")).alias("header")
    )
    data = lines.where(F.col("line_no") > 0).withColumn("_raw", split_csv_fields(F.col("line")))
    data = data.withColumn(
        "fields", F.transform("_raw", lambda t: F.when(F.length(t) > 0, t))
    )
    return data.join(headers, "shard")


def _field(name: str) -> Column:
    idx = F.array_position(F.col("header"), F.lit(name)).cast("int")
    return F.when(idx > 0, F.try_element_at(F.col("fields"), idx))


def parse_bound_lines(bound: DataFrame) -> DataFrame:
    """Typed event fields plus problem flags for lines from :func:`bind_to_headers`.

    Adds the nine event columns, ``count_ok`` (field count equals the header's
    and quotes close), ``time_ok`` and ``numbers_ok`` (every non-empty field of
    that kind parsed) and ``corrupt_record`` (the line text when any check fails).
    Field texts are projected first, so each is located once and the typed
    values and checks below read plain columns.
    """
    texts = bound.select(
        "period", "shard", "line_no", "line",
        ((F.size("_raw") == F.size("header")) & ~has_unclosed_quote(F.col("line"))).alias("count_ok"),
        *[_field(name).alias(f"_t_{name}") for name in EVENT_COLUMNS],
    )
    text = {name: F.col(f"_t_{name}") for name in EVENT_COLUMNS}
    typed = texts.select(
        "period", "shard", "line_no", "line", "count_ok",
        *[_typed(name, text[name]).alias(name) for name in EVENT_COLUMNS],
        *[text[name] for name in EVENT_COLUMNS],
    )
    time_ok = F.col("_t_event_time").isNull() | F.col("event_time").isNotNull()
    numbers_ok = F.lit(True)
    for name in INT_FIELDS + BIGINT_FIELDS + DOUBLE_FIELDS:
        numbers_ok = numbers_ok & (F.col(f"_t_{name}").isNull() | F.col(name).isNotNull())
    out = typed.select(
        "period", "shard", "line_no", "line", *EVENT_COLUMNS, "count_ok",
        time_ok.alias("time_ok"), numbers_ok.alias("numbers_ok"),
    )
    return out.withColumn(
        "corrupt_record",
        F.when(~(F.col("count_ok") & F.col("time_ok") & F.col("numbers_ok")), F.col("line")),
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Typed rows of raw CSV lines: period, shard, line_no, nine fields, corrupt_record."""
    parsed = parse_bound_lines(bind_to_headers(lines))
    return parsed.select("period", "shard", "line_no", *EVENT_COLUMNS, "corrupt_record")


def problem_lines(lines: DataFrame) -> DataFrame:
    """Data lines that do not parse cleanly, each with the first reason that applies.

    Reasons, in order: 'field_count' (field count differs from the header, or
    a quote never closes), 'bad_time' and 'bad_number'.  Empty fields are not
    problems.  The reason is one expression over the bound fields, so the
    filter on it that Spark pushes below the projection evaluates it only once.
    """
    bound = bind_to_headers(lines)
    count_ok = (F.size("_raw") == F.size("header")) & ~has_unclosed_quote(F.col("line"))
    t = _field("event_time")
    time_ok = t.isNull() | parse_time_text(t).isNotNull()
    numbers_ok = F.lit(True)
    for name in INT_FIELDS + BIGINT_FIELDS + DOUBLE_FIELDS:
        text = _field(name)
        numbers_ok = numbers_ok & (text.isNull() | _typed(name, text).isNotNull())
    reason = (
        F.when(~count_ok, F.lit("field_count"))
        .when(~time_ok, F.lit("bad_time"))
        .when(~numbers_ok, F.lit("bad_number"))
    )
    out = bound.select("period", "shard", "line_no", "line", reason.alias("reason"))
    return out.where(F.col("reason").isNotNull())


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Per period and header column, the narrowest type all non-empty values parse as.

    Types are tried in the order int, bigint, double, timestamp, string; a
    column with no non-empty value is string.  Values are paired with header
    names by position and reduced with map-side partial aggregation, so the
    shuffle carries one small row per (partition, period, column).
    """
    bound = bind_to_headers(lines)
    pairs = bound.select(
        "period", F.explode(F.arrays_zip(F.col("header").alias("name"), F.col("fields").alias("value"))).alias("p")
    ).select("period", F.col("p.name").alias("column_name"), F.col("p.value").alias("value"))
    pairs = pairs.where(F.col("column_name").isNotNull())
    v = F.col("value")
    present = v.isNotNull()
    is_int = parse_int_text(v, "int").isNotNull()
    is_bigint = parse_int_text(v, "bigint").isNotNull()
    is_double = v.rlike(DECIMAL_TEXT) & v.try_cast("double").isNotNull()
    is_time = parse_time_text(v).isNotNull()

    def all_of(cond: Column) -> Column:
        return F.coalesce(F.bool_and(F.when(present, cond)), F.lit(False))

    # Header names seen with no data still need a row.
    header_names = lines.where(F.col("line_no") == 0).select(
        "period", F.explode(split_csv_fields(F.col("line"))).alias("column_name")
    ).distinct()
    stats = pairs.groupBy("period", "column_name").agg(
        F.count(F.when(present, 1)).alias("n"),
        all_of(is_int).alias("is_int"),
        all_of(is_bigint).alias("is_bigint"),
        all_of(is_double).alias("is_double"),
        all_of(is_time).alias("is_time"),
    )
    out = header_names.join(stats, ["period", "column_name"], "left")
    inferred = (
        F.when(F.coalesce(F.col("n"), F.lit(0)) == 0, F.lit("string"))
        .when(F.col("is_int"), F.lit("int"))
        .when(F.col("is_bigint"), F.lit("bigint"))
        .when(F.col("is_double"), F.lit("double"))
        .when(F.col("is_time"), F.lit("timestamp"))
        .otherwise(F.lit("string"))
    )
    return out.select("period", "column_name", inferred.alias("inferred_type"))
