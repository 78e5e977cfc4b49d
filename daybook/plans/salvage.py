"""Rescuing the usable lines of files that were refused whole.

One unreadable value refuses its whole file.  Here each line is judged on its
own: usable lines are loaded under the file's date and the others are set
aside with the reason, so one bad line never keeps another out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.cleanse import DEFAULT_RULES, first_failing, standardize_names
from daybook.operators.columns import non_negative, present
from daybook.plans.guarded import replace_dates
from daybook.schemas import BRONZE_TEXT_LIMITS, GOLD_NAME_LIMITS, REPORT_FIELDS, SILVER_COLUMNS, SILVER_MEASURES
from daybook.session import stored
from daybook.sources.lines import conform_lines
from daybook.sources.warehouse import Warehouse


def line_outcomes(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Every line of ``files`` (``file_name``, ``file_date``) in silver's layout, with what becomes of it.

    ``outcome`` is the first that applies of ``bad_value``, ``too_long``,
    ``missing_value``, ``negative_value`` and ``loaded``; ``column_name`` is
    the first column it applies to.
    """
    typed = conform_lines(lines, name_bad=True).drop("ingested_at")
    dated = typed.join(files.select("file_name", F.col("file_date").alias("ingested_at")), "file_name")
    raw_lengths = {c: F.length(c) for c, _ in BRONZE_TEXT_LIMITS}
    measured = dated.withColumns({f"_length_{c}": n for c, n in raw_lengths.items()})
    named = standardize_names(measured)
    over = {c: F.col(f"_length_{c}") > limit for c, limit in BRONZE_TEXT_LIMITS}
    for c, limit in GOLD_NAME_LIMITS:
        over[c] = over[c] | (F.length(c) > limit)
    reasons = {
        "bad_value": F.col("bad_column"),
        "too_long": F.coalesce(*[F.when(over[c], c) for c in REPORT_FIELDS if c in over]),
        "missing_value": first_failing(named, DEFAULT_RULES.required, present),
        "negative_value": first_failing(named, DEFAULT_RULES.non_negative, non_negative),
    }
    first = F.coalesce(*[F.when(c.isNotNull(), F.struct(F.lit(r).alias("outcome"), c.alias("column_name"))) for r, c in reasons.items()])
    return named.withColumn("_first", first).select(
        "file_name",
        *SILVER_COLUMNS,
        F.coalesce("_first.outcome", F.lit("loaded")).alias("outcome"),
        F.col("_first.column_name").alias("column_name"),
    )


def salvage_files(wh: Warehouse, files: DataFrame, lines: DataFrame) -> DataFrame:
    """Load the usable lines of refused ``files`` and set the others aside; returns all lines with their outcome.

    Dates that a whole file was loaded for stay as they are.  Running it again adds no row.
    """
    judged = stored(line_outcomes(lines, files), "salvaged-lines")
    with wh.change():
        whole = wh.read("deliveries").where("status = 'loaded'").select(F.col("file_date").alias("ingested_at"))
        usable = judged.where("outcome = 'loaded'").join(whole, "ingested_at", "left_anti").select(*SILVER_COLUMNS)
        if not usable.isEmpty():
            replace_dates(wh, stored(usable.hint("rebalance", F.col("ingested_at")), "planned-rows"))
        wh.replace_partitions(judged.where("outcome != 'loaded'"), "quarantine")
    names = ("country_region", "province_state")
    return judged.select("file_name", "ingested_at", *names, *SILVER_MEASURES, "outcome", "column_name")
