"""Deterministic surrogate keys for the region dimension."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _encode_part(col: Column) -> Column:
    # '<length>:<value>' keeps ('a|b', c) and (a, 'b|c') apart; '-' is NULL.
    return F.when(col.isNull(), F.lit("-")).otherwise(
        F.concat(F.length(col).cast("string"), F.lit(":"), col)
    )


def region_key(country: Column, province: Column) -> Column:
    """SHA-256 hex digest of the encoded (country, province) pair.

    The same region gets the same key on every run and on every date, and a
    64-character digest can never equal a stored 36-character UUID key.
    """
    encoded = F.concat(_encode_part(country), F.lit("|"), _encode_part(province))
    return F.sha2(encoded, 256)
