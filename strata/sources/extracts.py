"""Typed loading of raw extract files.

Source extracts are comma-separated text with a header line.  They arrive as
a table of lines (``file_name``, ``line_no``, ``line``) or as files read with
``read_extract_files``.  ``parse_extract_lines`` applies the load rules:

* a file belongs to a table by its name stem (the file name after the
  folder, before the last ``_``);
* line 1 of each file is a header and is skipped; one trailing carriage
  return is removed; empty lines are ignored; a (file, line number) pair
  counts once however often it is delivered;
* fields split at every comma with no quoting, so quotes and spaces stay;
  the field count must equal the schema's; an empty field is NULL;
* an integer field is an optional ``-`` and digits within the type's range,
  a DATE field a calendar date ``yyyy-MM-dd``, a TIMESTAMP_NTZ field such a
  date at midnight; any field over 50 characters rejects the line.

A failing line is not dropped: it comes back with a ``reject_reason``, so
accepted plus rejected lines always equal the distinct data lines.
Everything is built-in expressions in one map stage after the de-duplication
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.model import bounded_broadcast
from strata.schemas import BRONZE, EXTRACT_STEMS, MAX_STRING_LENGTH

REJECT_REASON = "reject_reason"
LINE_COLUMNS = ["file_name", "line_no", "line"]

_INTEGER_TYPES = {T.IntegerType: "int", T.LongType: "bigint", T.ShortType: "smallint", T.ByteType: "tinyint"}


def file_stem(file_name: str | Column = "file_name") -> Column:
    """Name stem of an extract file: after the last '/', before the last '_'."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    base = F.regexp_extract(c, r"[^/]*$", 0)
    return F.regexp_extract(base, r"^(.*)_[^_]*$", 1)


def file_ranges(lines: DataFrame) -> dict[str, tuple[str, str]]:
    """First and last file name of every source table that has lines.

    Reads only the file names.  A filter on the range reaches the Parquet reader, which then skips row
    groups of other tables; a filter on the stem, a computed value, does not."""
    table = F.create_map(*[F.lit(x) for t, stem in EXTRACT_STEMS.items() for x in (stem, t)])[file_stem()]
    ranges = lines.groupBy(table.alias("table")).agg(F.min("file_name"), F.max("file_name")).filter("table IS NOT NULL")
    return {name: (first, last) for name, first, last in ranges.collect()}


def lines_of_table(lines: DataFrame, table: str, ranges: dict[str, tuple[str, str]]) -> DataFrame:
    """The lines between the first and the last file of a table, which may include others'."""
    return lines.filter(F.col("file_name").between(*ranges[table])) if table in ranges else lines.filter(F.lit(False))


def distinct_lines(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per (file_name, line_no) and ``keep``; repeated lines are equal in all these columns.

    A hash aggregate with map-side combine, so repeats are removed before the
    shuffle however many copies one line has."""
    return lines.select(*keep, "file_name", "line_no", "line").distinct()


def _strip_cr(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.expr("substring(line, 1, length(line) - 1)")).otherwise(line)


def _field_problem(name: str, dtype: T.DataType, raw: Column) -> tuple[Column, Column]:
    """(value, problem) of one text field under its declared type."""
    value = F.nullif(raw, F.lit(""))
    too_long = F.length(raw) > MAX_STRING_LENGTH
    if type(dtype) in _INTEGER_TYPES:
        target = _INTEGER_TYPES[type(dtype)]
        typed = value.try_cast(target)
        bad = value.isNotNull() & (~value.rlike(r"^-?[0-9]+\z") | typed.isNull())
        kind = "not an integer in range"
    elif isinstance(dtype, (T.DateType, T.TimestampNTZType)):
        day = F.try_to_date(value, "yyyy-MM-dd")
        bad = value.isNotNull() & (~value.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") | day.isNull())
        typed = day if isinstance(dtype, T.DateType) else day.cast("timestamp_ntz")
        kind = "not a date yyyy-MM-dd"
    elif isinstance(dtype, T.StringType):
        typed, bad, kind = value, F.lit(False), ""
    else:
        raise TypeError(f"unsupported extract column type {dtype!r} for {name}")
    problem = (F.when(F.coalesce(too_long, F.lit(False)), F.lit(f"{name}: longer than {MAX_STRING_LENGTH} characters"))
               .when(F.coalesce(bad, F.lit(False)), F.lit(f"{name}: {kind}")))
    return typed, problem


def parse_lines(lines: DataFrame, schema: T.StructType, dedupe: bool = True, keep: Sequence[str] = ()) -> DataFrame:
    """Parse data lines against ``schema``.  Columns named in ``keep``, such as the day of a
    delivery, tell lines apart like their file and number, and come first in the result.

    Returns the schema's columns plus ``file_name``, ``line_no``, ``line``
    and ``reject_reason`` (NULL for an accepted line).  Header and empty
    lines are left out; repeated (file, line) pairs count once (pass
    ``dedupe=False`` when the input is already free of repeats, as in a
    stream that drops them with its own state)."""
    data = (distinct_lines(lines, keep) if dedupe else lines).filter(F.col("line_no") != 1)
    text = _strip_cr(F.col("line"))
    data = data.withColumn("__text", text).filter(F.col("__text") != "")
    fields = F.split(F.col("__text"), ",", -1)
    data = data.withColumn("__fields", fields)
    width = len(schema.fields)
    count_problem = F.when(F.size("__fields") != width,
                           F.concat(F.lit(f"expected {width} fields, found "), F.size("__fields").cast("string")))
    typed, problems = [], [count_problem]
    for i, field in enumerate(schema.fields):
        raw = F.try_element_at(F.col("__fields"), F.lit(i + 1))
        value, problem = _field_problem(field.name, field.dataType, raw)
        typed.append(value.cast(field.dataType).alias(field.name))
        problems.append(problem)
    reason = reduce(lambda a, b: F.coalesce(a, b), problems)
    return data.select(*keep, *typed, *LINE_COLUMNS, reason.alias(REJECT_REASON))


def parse_extract_lines(lines: DataFrame, table: str, dedupe: bool = True, keep: Sequence[str] = ()) -> DataFrame:
    """Parse the lines of one source table's extract files (see ``parse_lines``)."""
    stem = EXTRACT_STEMS[table]
    return parse_lines(lines.filter(file_stem() == F.lit(stem)), BRONZE[table], dedupe=dedupe, keep=keep)


def lines_by_stem(lines: DataFrame) -> DataFrame:
    """Distinct lines with their file ``stem``, ready to be split per table."""
    return distinct_lines(lines).withColumn("stem", file_stem())


def accepted_rows(parsed: DataFrame, table: str, keep: Sequence[str] = ()) -> DataFrame:
    """Typed bronze rows of accepted lines, values as sent."""
    return parsed.filter(F.col(REJECT_REASON).isNull()).select(*keep, *[f.name for f in BRONZE[table].fields])


def split_by_outcome(parsed: DataFrame) -> DataFrame:
    """Parsed lines ready to be written once, split by ``outcome``: typed values of
    ``accepted`` lines, and text and reason of ``rejected`` ones."""
    rejected = F.col(REJECT_REASON).isNotNull()
    return parsed.withColumns({"line": F.when(rejected, F.col("line")), "reason": F.col(REJECT_REASON),
                               "outcome": F.when(rejected, "rejected").otherwise("accepted")}).drop(REJECT_REASON)


def rejected_lines(parsed: DataFrame, table: str) -> DataFrame:
    """Rejected lines with their table and reason, for quarantine."""
    return parsed.filter(F.col(REJECT_REASON).isNotNull()).select(
        F.lit(table).alias("table_name"), "file_name", "line_no", "line", F.col(REJECT_REASON).alias("reason"))


def rejected_lines_by_stem(by_stem: DataFrame) -> DataFrame:
    """Rejected lines of every source table, from distinct lines that carry
    their ``stem`` (``lines_by_stem``).  Stored partitioned by stem, each
    table's branch reads only its own partition."""
    return reduce(DataFrame.unionByName, [
        rejected_lines(parse_lines(by_stem.filter(F.col("stem") == F.lit(stem)).drop("stem"), BRONZE[t],
                                   dedupe=False), t)
        for t, stem in EXTRACT_STEMS.items()])


def all_rejected_lines(lines: DataFrame) -> DataFrame:
    """Rejected lines of every source table."""
    return rejected_lines_by_stem(lines_by_stem(lines))


def read_extract(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Typed load of one table's extract files under ``path``: the parsed
    lines with ``reject_reason`` (split with ``accepted_rows`` and
    ``rejected_lines``)."""
    return parse_extract_lines(read_extract_files(spark, path), table)


def read_extract_files(spark: SparkSession, path: str) -> DataFrame:
    """Read extract files (``*.csv`` under ``path``) as lines with their file
    name and 1-based line number.

    Files are read as splittable text, so a large file is spread over many
    tasks.  A line's number is the count of lines in earlier splits of its
    file plus its position inside its own split: rows of one split are
    consecutive in ``monotonically_increasing_id``, so the position is the
    distance from the split's first id.  Only one row per split is
    aggregated and joined back; the lines themselves are never shuffled.
    Lines are split at ``\\n`` only, so a carriage return stays on its line
    for the parser to remove."""
    raw = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true")
           .option("pathGlobFilter", "*.csv").text(path)
           .select(F.col("_metadata.file_path").alias("file_name"),
                   F.col("_metadata.file_block_start").alias("__split"),
                   F.monotonically_increasing_id().alias("__seq"), F.col("value").alias("line")))
    splits = raw.groupBy("file_name", "__split").agg(F.min("__seq").alias("__first"),
                                                     F.count(F.lit(1)).alias("__n"))
    earlier = Window.partitionBy("file_name").orderBy("__split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("file_name", "__split", "__first",
                           F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"))
    numbered = raw.join(bounded_broadcast(splits), ["file_name", "__split"])
    return numbered.select(
        "file_name", (F.col("__before") + F.col("__seq") - F.col("__first") + 1).cast("long").alias("line_no"), "line")


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) over the extract_lines table.
# --------------------------------------------------------------------------

def _duck_field(i: int, name: str, dtype: T.DataType) -> tuple[str, str]:
    raw = f"f[{i + 1}]"
    val = f"nullif({raw}, '')"
    long_ = f"WHEN length({raw}) > {MAX_STRING_LENGTH} THEN '{name}: longer than {MAX_STRING_LENGTH} characters'"
    if type(dtype) in _INTEGER_TYPES:
        target = {"int": "INTEGER", "bigint": "BIGINT", "smallint": "SMALLINT", "tinyint": "TINYINT"}[
            _INTEGER_TYPES[type(dtype)]]
        value = f"try_cast({val} AS {target})"
        bad = f"{val} IS NOT NULL AND (NOT regexp_full_match({val}, '-?[0-9]+') OR try_cast({val} AS {target}) IS NULL)"
        kind = "not an integer in range"
    elif isinstance(dtype, (T.DateType, T.TimestampNTZType)):
        day = f"CAST(try_strptime({val}, '%Y-%m-%d') AS DATE)"
        value = day if isinstance(dtype, T.DateType) else f"CAST({day} AS TIMESTAMP)"
        bad = f"{val} IS NOT NULL AND (NOT regexp_full_match({val}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') OR {day} IS NULL)"
        kind = "not a date yyyy-MM-dd"
    else:
        value, bad, kind = val, "FALSE", ""
    return value, f"CASE {long_} WHEN {bad} THEN '{name}: {kind}' END"


def parsed_lines_sql(table: str) -> str:
    """DuckDB query of all parsed data lines of one table, with reject reasons."""
    schema = BRONZE[table]
    stem = EXTRACT_STEMS[table]
    values, problems = [], []
    for i, field in enumerate(schema.fields):
        v, p = _duck_field(i, field.name, field.dataType)
        values.append(f"{v} AS {field.name}")
        problems.append(p)
    width = len(schema.fields)
    reason = (f"coalesce(CASE WHEN len(f) <> {width} THEN 'expected {width} fields, found ' || len(f) END, "
              f"{', '.join(problems)})")
    return f"""
SELECT {', '.join(values)}, file_name, line_no, line, {reason} AS reject_reason
FROM (
  SELECT file_name, line_no, line, string_split(text, ',') AS f FROM (
    SELECT file_name, line_no, any_value(line) AS line,
           CASE WHEN ends_with(any_value(line), chr(13)) THEN left(any_value(line), length(any_value(line)) - 1)
                ELSE any_value(line) END AS text
    FROM extract_lines
    WHERE regexp_extract(regexp_extract(file_name, '[^/]*$', 0), '^(.*)_[^_]*$', 1) = '{stem}'
    GROUP BY file_name, line_no) d
  WHERE line_no <> 1 AND text <> '') s"""


def bronze_table_sql(table: str) -> str:
    """DuckDB query of the accepted bronze rows of one table."""
    cols = ", ".join(f.name for f in BRONZE[table].fields)
    return f"SELECT {cols} FROM ({parsed_lines_sql(table)}) p WHERE reject_reason IS NULL"


def extract_rejects_sql() -> str:
    """DuckDB query of every rejected line (reason text left out of comparisons)."""
    parts = [f"SELECT '{t}' AS table_name, file_name, line_no, line, reject_reason AS reason "
             f"FROM ({parsed_lines_sql(t)}) p WHERE reject_reason IS NOT NULL" for t in EXTRACT_STEMS]
    return "\nUNION ALL\n".join(parts)
