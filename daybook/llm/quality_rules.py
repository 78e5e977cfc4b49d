"""Quality rules as a ledger of failure bits, in DataFrame operations only.

Every rule is evaluated once per document.  The ledger keeps the measurements
and one bit per failed rule.  A policy is a named bit mask: a document passes
if it fails none of the policy's rules.  Changing a policy, or asking what a
single rule removes, then only reads the bits and never the texts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.tables import WORD, let, read_table, text_of

#: Each rule's failing condition on the measurements; its place is its bit.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "n_lines > 3 and 2 * n_dup_lines > n_lines",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 15 * n_words",
}

#: Policies by version: the rules that remove a document.
POLICIES = {
    "base": ("too_few_words", "repeated_phrases"),
    "v1": ("too_few_words", "repeated_phrases", "symbols", "repeated_lines", "short_words", "long_words"),
}


def policy_mask(rules: tuple[str, ...]) -> int:
    return sum(1 << list(RULES).index(rule) for rule in rules)


def _repeated_words(words: Column) -> Column:
    """Words inside any run of three words that the text holds at least twice.

    The runs' hashes are sorted together with their positions, so equal runs
    are neighbours; the positions of repeated runs, in order, then give the
    number of words that they cover.
    """

    def covered(w: Column) -> Column:
        runs = F.transform(
            F.sequence(F.lit(1), F.size(w) - 2),
            lambda i: F.struct(
                F.xxhash64(F.get(w, i - 1), F.get(w, i), F.get(w, i + 1)).alias("run"), i.alias("at")
            ),
        )

        def repeated(s: Column) -> Column:
            def position(x: Column, j: Column) -> Column:
                same = (F.get(s, j - 1)["run"] == x["run"]) | (F.get(s, j + 1)["run"] == x["run"])
                return F.when(same, x["at"])

            return F.sort_array(F.array_compact(F.transform(s, position)))

        def length(p: Column) -> Column:
            step = F.transform(p, lambda at, j: F.least(F.lit(3), F.coalesce(F.get(p, j + 1) - at, F.lit(3))))
            return F.aggregate(step, F.lit(0), lambda total, x: total + x)

        return let(let(F.sort_array(runs), repeated), length)

    return F.when(F.size(words) > 3, let(words, covered)).otherwise(0)


def measure(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """What the rules look at: one row of counts per document."""
    text = text_of(text_column)
    split = docs.select(
        F.col(id_column),
        text.alias("text"),
        F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"),
    )
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD))
    line_counts = let(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("distinct")))
    return split.select(
        id_column,
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        line_counts.alias("lines"),
        _repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
    ).select(
        id_column,
        "n_words",
        "word_chars",
        "n_symbols",
        F.col("lines.n").cast("long").alias("n_lines"),
        (F.col("lines.n") - F.col("lines.distinct")).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
    )


def rule_ledger(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Measurements and ``failed_rules``, one bit per rule of ``RULES``.

    A null or empty text has no words and fails ``too_few_words`` only.
    Repeated rows get equal ledger rows; an empty table gives none.
    """
    bits = [F.when(F.expr(rule), 1 << bit).otherwise(0) for bit, rule in enumerate(RULES.values())]
    return measure(docs, id_column, text_column).withColumn("failed_rules", reduce(Column.bitwiseOR, bits))


def passes(policy: str) -> Column:
    return F.col("failed_rules").bitwiseAND(policy_mask(POLICIES[policy])) == 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that only it removes.

    Documents are first counted per distinct bit set, of which there are at
    most two to the number of rules.
    """
    mask = policy_mask(POLICIES[policy])
    sets = ledger.groupBy(F.col("failed_rules").bitwiseAND(mask).alias("bits")).agg(F.count(F.lit(1)).alias("n"))
    rules = F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.lit(policy_mask((rule,))).alias("bit")) for rule in POLICIES[policy]
    ])
    failed = F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)
    alone = F.when(F.col("bits") == F.col("bit"), F.col("n")).otherwise(0)
    return (
        sets.select("bits", "n", F.inline(rules))
        .groupBy("rule")
        .agg(F.sum(failed).alias("n_failed"), F.sum(alone).alias("n_only_this"))
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's ledger row with the verdicts of the base and current policies."""
    ledger = rule_ledger(read_table(spark, folder, "documents"))
    return ledger.select("*", (~passes("base")).alias("base_failed"), passes("v1").alias("kept"))
