"""Text quality by a sparse ensemble of rules over simple statistics.

Small decision trees are grown on labelled documents.  Every path from a root
is a rule: a conjunction such as ``symbols > 0.2 AND capitals <= 0.1``.  A
logistic regression with a lasso penalty then weighs the rules, and most get
no weight.  What is left is one Spark SQL expression over the statistics, so
documents are scored without any Python.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.tables import WORD, fold, let, read_table, stored, text_of

#: Labelled documents that the rules are learned from, at most.
SAMPLE_DOCS = 20_000
TREES = 24
DEPTH = 3
#: Weight of the lasso penalty; a larger one leaves fewer rules.
PENALTY = 0.002

#: What the rules look at, from the counts of ``text_statistics``; an empty text has 0 everywhere.
STATISTICS = {
    "words": "n_words",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols": "n_symbols / greatest(n_words, 1)",
    "marks": "n_marks / greatest(n_words, 1)",
    "capitals": "n_capitals / greatest(word_chars, 1)",
    "digits": "n_digits / greatest(word_chars, 1)",
    "stutters": "n_stutters / greatest(n_words, 1)",
    "variety": "n_distinct / greatest(n_words, 1)",
    "repeated_lines": "1 - n_distinct_lines / greatest(n_lines, 1)",
}


def text_statistics(docs: DataFrame, columns: tuple[str, ...], text_column: str = "text") -> DataFrame:
    """``columns`` of ``docs``, renamed ``id_0``, ``id_1``..., and the numbers in ``STATISTICS``."""
    ids = [F.col(c).alias(f"id_{k}") for k, c in enumerate(columns)]
    names = [f"id_{k}" for k in range(len(columns))]
    text = text_of(text_column)
    split = docs.select(*ids, text.alias("text"), F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD))
    line_counts = let(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("distinct")))

    def stutters(words: Column) -> Column:
        return F.size(F.filter(words, lambda word, k: word == F.get(words, k - 1)))

    counted = split.select(
        *names,
        F.size("words").alias("n_words"),
        F.char_length(F.array_join("words", "")).alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>{}\[\]=_~^\\]")).alias("n_symbols"),
        F.regexp_count("text", F.lit("[!?]")).alias("n_marks"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).alias("n_capitals"),
        F.regexp_count("text", F.lit("[0-9]")).alias("n_digits"),
        let(F.col("words"), stutters).alias("n_stutters"),
        F.size(F.array_distinct("words")).alias("n_distinct"),
        line_counts.alias("lines"),
    ).select("*", F.col("lines.n").alias("n_lines"), F.col("lines.distinct").alias("n_distinct_lines"))
    numbers = [F.expr(e).cast("double").alias(name) for name, e in STATISTICS.items()]
    return counted.select(*names, *numbers)


def tree_paths(described: str, names: list[str]) -> list[str]:
    """The rules of trees given by Spark's description of them: one per path from a root to any node.

    A path that splits on one statistic twice keeps only the later, tighter limit.
    """
    rules: dict[str, None] = {}
    path: list[tuple[str, str]] = []
    top = None
    for line in described.splitlines():
        found = re.search(r"^(\s*)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if found:
            top = len(found[1]) if top is None else top
            side = f"{names[int(found[2])]} {found[3]}"
            path = [*path[: len(found[1]) - top], (side, f"{float(found[4])!r}D")]
            rules[" AND ".join(f"{side} {limit}" for side, limit in sorted(dict(path).items()))] = None
        elif "Tree " in line:
            top, path = None, []
    return list(rules)


@dataclass
class RuleEnsemble:
    """Rules over the statistics with their weights; ``bias`` counts for every document."""

    bias: float
    rules: dict[str, float]

    def score(self) -> Column:
        """The probability of good quality, as a column over ``STATISTICS``."""
        total = F.lit(float(self.bias))
        for rule, weight in self.rules.items():
            total = total + F.when(F.expr(rule), float(weight)).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def fit_rules(sample: DataFrame, penalty: float = PENALTY) -> RuleEnsemble:
    """Fit on ``sample``, with the columns of ``STATISTICS`` and ``label`` (0.0 or 1.0).

    Without both labels there are no rules, and every document gets the same score.
    """
    n, good = sample.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if not 0 < good < n:
        return RuleEnsemble(math.log((good + 0.5) / (n - good + 0.5)), {})
    names = list(STATISTICS)
    features = sample.select("label", array_to_vector(F.array(*names)).alias("features"))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, featureSubsetStrategy="onethird", seed=7)
    rules = tree_paths(forest.fit(features).toDebugString, names)
    held = F.array(*[F.expr(rule).cast("double") for rule in rules])
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty)
    fitted = lasso.fit(sample.select("label", array_to_vector(held).alias("features")))
    weights = {rule: float(w) for rule, w in zip(rules, fitted.coefficients.toArray(), strict=True) if w}
    return RuleEnsemble(float(fitted.intercept), weights)


def labelled_statistics(
    docs: DataFrame, labels: DataFrame, limit: int = SAMPLE_DOCS, id_column: str = "doc_id", label_column: str = "quality"
) -> DataFrame:
    """Statistics and ``label`` of at most ``limit`` labelled documents, in the same order in every run.

    The sample is the first by a hash of the id.  A document labelled more
    than once is good if every label says so; null ids and labels don't count.
    """
    marks = (
        labels.where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull())
        .groupBy(F.col(id_column).alias("_id"))
        .agg(F.min(label_column).cast("double").alias("_label"))
        .orderBy(F.xxhash64("_id"), "_id")
        .limit(limit)
    )
    # ``limit`` bounds the broadcast table and the single partition.
    labelled = docs.select(F.col(id_column).alias("_id"), "text").join(F.broadcast(marks), "_id")
    found = stored(text_statistics(labelled, ("_id", "_label")), "quality-sample")
    return found.repartition(1).sortWithinPartitions("id_0", *STATISTICS).withColumnRenamed("id_1", "label")


def score_quality(docs: DataFrame, ensemble: RuleEnsemble, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column`` and ``score`` (0 to 1) of every document.

    Null texts count as empty; an empty text is scored by the rules like any
    other.  Repeated rows and null ids are kept, and an empty table gives no
    rows.
    """
    scored = text_statistics(docs, (id_column,), text_column).select("id_0", ensemble.score().alias("score"))
    return scored.withColumnRenamed("id_0", id_column)


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a quarter of the documents are held out from learning."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    ensemble = fit_rules(labelled_statistics(docs, labels.where(fold("doc_id", 4) != 2)))
    return score_quality(docs, ensemble).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
