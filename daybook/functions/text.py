"""Column expressions for names: stripping, title case and placeholders.

All of them are built from Spark SQL functions, so they run inside the JVM
and never call back into Python.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from daybook.schemas import MISSING_TOKENS, PLACEHOLDER_VALUES

# Unicode white space plus the ASCII separators U+001C..U+001F, which
# Python's str.strip() also removes.
_OUTER_SPACE = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$"
# Names of ASCII letters with single spaces between words, which initcap handles alone.
_PLAIN_NAME = r"^[A-Za-z]+(?: [A-Za-z]+)*\z"
# Text made only of lower-case letters and spaces, which initcap handles once it is stripped.
_SIMPLE_WORDS = r"^[\p{Ll} ]*$"
# Runs of cased letters (upper, lower or title case) and runs of anything else.
_CASED_RUNS = r"[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+"


def strip_outer_space(col: Column) -> Column:
    """Remove leading and trailing white space (not just ASCII spaces)."""
    return F.regexp_replace(col, _OUTER_SPACE, "")


def title_case(col: Column) -> Column:
    """Strip, lower-case and title-case a name; NULL stays NULL.

    A word starts after any character that is not a cased letter, so
    ``cote d'ivoire`` gives ``Cote D'Ivoire`` and ``2nd st`` gives
    ``2Nd St``.  ``initcap`` alone only starts words after spaces, so the
    text is split into runs of cased and uncased characters first and
    ``initcap`` is applied to each run.
    """
    lowered = F.lower(strip_outer_space(col))
    runs = F.regexp_extract_all(lowered, F.lit(_CASED_RUNS), 0)
    titled = F.array_join(F.transform(runs, lambda run: F.initcap(run)), "")
    # Words of lower-case letters separated by spaces need no splitting.
    simple = F.when(lowered.rlike(_SIMPLE_WORDS), F.initcap(lowered)).otherwise(titled)
    return F.when(col.isNull(), F.lit(None).cast("string")).when(col.rlike(_PLAIN_NAME), F.initcap(col)).otherwise(simple)


def standardize_placeholder(col: Column, values: Iterable[str] = PLACEHOLDER_VALUES) -> Column:
    """Replace the exact placeholder spellings with the text ``None``.

    The match is exact and case-sensitive; a real NULL is left as NULL.
    """
    return F.when(col.isin(list(values)), F.lit("None")).otherwise(col)


def null_missing_tokens(col: Column, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """NULL a field whose whole text is a missing-value token (exact match)."""
    return F.when(col.isin(list(tokens)), F.lit(None).cast("string")).otherwise(col)
