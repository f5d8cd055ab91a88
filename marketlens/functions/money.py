"""Money expressions: exact decimals, half-up rounding, wire decimals.

Money stays ``decimal`` end to end. Sums widen to ``decimal(22,2)``; means are
computed as exact ``sum / count`` and rounded half-up once, so a mean never
suffers the double rounding of ``avg`` (which rounds to six places first).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
TOTAL = T.DecimalType(22, 2)


def half_up(col: Column, places: int = 2, dtype: T.DataType = TOTAL) -> Column:
    """Round a decimal half-up (away from zero on a tie) and cast to ``dtype``."""
    return F.round(col, places).cast(dtype)


def exact_mean(total: Column, count: Column, places: int = 2) -> Column:
    """``total / count`` rounded half-up to ``places``; NULL when ``count`` is 0."""
    return F.when(count > 0, half_up(total.cast(TOTAL) / count.cast("decimal(12,0)"), places))


def mean_of(col: Column, places: int = 2) -> Column:
    """Aggregate: the exact half-up mean of the non-NULL values of a decimal column."""
    return exact_mean(F.sum(col), F.count(col), places)


def decode_wire_decimal(encoded: Column, scale: int = 2, dtype: T.DataType = MONEY) -> Column:
    """Decode a change-capture decimal: base64 of a big-endian two's-complement
    unscaled integer. NULL when missing, not base64, empty, longer than eight
    bytes, or too large for ``dtype``.

    Runs as built-in expressions: base64 to bytes, bytes to hex, sign-extend
    the hex to 16 digits, then read it as a signed 64-bit integer.
    """
    hexed = F.nullif(F.hex(F.try_to_binary(encoded, F.lit("base64"))), F.lit(""))
    negative = F.substring(hexed, 1, 1).isin("8", "9", "A", "B", "C", "D", "E", "F")
    padded = F.when(negative, F.lpad(hexed, 16, "F")).otherwise(F.lpad(hexed, 16, "0"))
    unscaled = F.conv(padded, 16, -10).cast(T.DecimalType(19, 0))
    value = unscaled * F.lit(Decimal(1).scaleb(-scale))
    return F.when(F.length(hexed) <= 16, value.try_cast(dtype))


def half_up_mean_sql(total: str, count: str) -> str:
    """DuckDB text for ``total / count`` rounded half-up to cents, exactly.

    DuckDB divides decimals in floating point, so the DuckDB statements work in
    integer cents instead: round(c / n) = floor((2c + n) / 2n) for c >= 0.
    """
    cents = f"CAST(({total}) * 100 AS HUGEINT)"
    n = f"CAST(({count}) AS HUGEINT)"
    q = (
        f"CASE WHEN {n} = 0 OR ({total}) IS NULL THEN NULL "
        f"WHEN {cents} >= 0 THEN (2 * {cents} + {n}) // (2 * {n}) "
        f"ELSE -((2 * (-{cents}) + {n}) // (2 * {n})) END"
    )
    return f"CAST(CAST(({q}) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(22,2))"


def mean_sql(expr: str) -> str:
    """DuckDB text for the exact half-up mean of the non-NULL values of ``expr``."""
    return half_up_mean_sql(f"sum({expr})", f"count({expr})")


def wire_decimal_sql(expr: str) -> str:
    """DuckDB text decoding a change-capture decimal, as ``decode_wire_decimal``."""
    h = f"nullif(hex(try(from_base64({expr}))), '')"
    unsigned = f"('0x' || {h})::HUGEINT"
    signed = (
        f"CASE WHEN substr({h}, 1, 1) IN ('8','9','A','B','C','D','E','F') "
        f"THEN {unsigned} - (CAST(1 AS HUGEINT) << (4 * length({h}))) ELSE {unsigned} END"
    )
    value = f"CAST({signed} AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2))"
    return (
        f"(CASE WHEN length({h}) <= 16 AND abs({value}) < 10000000000 "
        f"THEN CAST({value} AS DECIMAL(12,2)) END)"
    )
