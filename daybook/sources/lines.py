"""Typing raw report lines into the bronze layout by column name.

A raw line is ``file_name`` plus the fourteen report fields as text, as a
CSV scan or a line feed delivers them.  Typing is one projection of
pattern checks and ``try_cast`` expressions, so it stays inside whole-stage
code generation and never shuffles.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.calendar import FILE_DATE_FORMAT, file_name_date
from daybook.functions.parsing import bad_value, parse_count, parse_double, parse_fips, parse_timestamp
from daybook.session import stored
from daybook.schemas import (
    BRONZE_COLUMNS,
    BRONZE_TEXT_LIMITS,
    COUNT_FIELDS,
    DOUBLE_FIELDS,
    MISSING_TOKENS,
    REPORT_FIELDS,
    TEXT_FIELDS,
)


def null_tokens(lines: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """NULL every report field whose whole text is a missing-value token; ``carried`` columns stay."""
    # As SQL text, because a call into the JVM for every token of every field takes longer than a small load.
    tokens = ", ".join(f"'{token}'" for token in MISSING_TOKENS)
    fields = [F.expr(f"CASE WHEN {c} IN ({tokens}) THEN NULL ELSE {c} END").alias(c) for c in REPORT_FIELDS]
    return lines.select(*carried, "file_name", *fields)


def conform_lines(
    lines: DataFrame, date_format: str = FILE_DATE_FORMAT, carried: tuple[str, ...] = (), name_bad: bool = False
) -> DataFrame:
    """Type raw lines into bronze columns and flag unreadable values.

    Output columns: ``file_name``, the bronze columns (``ingested_at`` is the
    date the file name carries, NULL for an invalid name) and ``bad_value``,
    true when some present field could not be typed; such a field is NULL.
    Text fields keep their text unchanged, and ``carried`` columns come first.
    With ``name_bad`` the first unreadable field is named in ``bad_column``.

    The work is split into three projections (tokens, typed values, flags)
    so that each field is parsed once and each generated method stays small.
    """
    parsers = {"fips": parse_fips, "last_update": parse_timestamp}
    parsers.update({c: parse_count for c in COUNT_FIELDS})
    parsers.update({c: parse_double for c in DOUBLE_FIELDS})
    texts = null_tokens(lines, carried)
    typed = texts.select(
        *carried,
        "file_name",
        *[F.col(c) for c in TEXT_FIELDS],
        *[F.col(c).alias(f"_text_{c}") for c in parsers],
        *[parser(F.col(c)).alias(c) for c, parser in parsers.items()],
        file_name_date(F.col("file_name"), date_format).alias("ingested_at"),
    )
    flags = {c: bad_value(F.col(f"_text_{c}"), F.col(c)) for c in REPORT_FIELDS if c in parsers}
    named = [F.coalesce(*[F.when(flag, c) for c, flag in flags.items()]).alias("bad_column")] if name_bad else []
    return typed.select(
        *carried,
        "file_name",
        *BRONZE_COLUMNS,
        reduce(lambda a, b: a | b, flags.values()).alias("bad_value"),
        *named,
    )


def parsed_once(rows: DataFrame) -> DataFrame:
    """``rows``, with every column computed before anything above looks at it.

    Spark moves a filter on a parsed value below the parsing, and then parses
    again for each condition.  A generator keeps it above.  It computes all
    columns of ``rows``, so select the needed ones first.
    """
    return rows.select(F.inline(F.array(F.struct(*rows.columns))))


def typed_table(lines: DataFrame, date_format: str = FILE_DATE_FORMAT) -> DataFrame:
    """``conform_lines``, done once and written to the shared working folder, one folder per file.

    Parsing costs far more than moving a line, and a feed may arrive in few
    large row groups, so the files are dealt over the tasks first.  Whoever
    then asks for some of the files reads their lines only and parses nothing.
    """
    tasks = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return stored(conform_lines(lines.repartition(tasks, "file_name"), date_format), "typed-lines", "file_name")


def too_long(limits=BRONZE_TEXT_LIMITS) -> Column:
    """True when some text column is longer (in characters) than its limit."""
    checks = [F.coalesce(F.length(c) > n, F.lit(False)) for c, n in limits]
    return reduce(lambda a, b: a | b, checks)
