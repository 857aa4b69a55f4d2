"""Human-readable number formatting for trace lines."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


def java_double(x: float | None) -> str:
    """Format a double the way Java prints it, using the shortest round-trip digits.

    Plain notation with at least one fractional digit for 1e-3 <= |x| < 1e7
    (``22.0``, ``45.5``), otherwise ``d.dddE[-]n`` (``1.0E-4``, ``1.2345678E7``).
    Null prints as ``null``.
    """
    if x is None or (isinstance(x, float) and math.isnan(x)):
        return "null" if x is None else "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "-0.0" if math.copysign(1.0, x) < 0 else "0.0"
    sign = "-" if x < 0 else ""
    digits, exponent = _shortest_digits(abs(x))
    # value = 0.d1d2d3... * 10**exponent
    ax = abs(x)
    if 1e-3 <= ax < 1e7:
        if exponent <= 0:
            text = "0." + "0" * (-exponent) + digits
        elif exponent >= len(digits):
            text = digits + "0" * (exponent - len(digits)) + ".0"
        else:
            text = digits[:exponent] + "." + digits[exponent:]
        return sign + text
    mantissa = digits[0] + "." + (digits[1:] or "0")
    return f"{sign}{mantissa}E{exponent - 1}"


def _shortest_digits(ax: float) -> tuple[str, int]:
    """Significant digits and decimal exponent of repr(ax): ax = 0.digits * 10**exp."""
    mant, _, exp = repr(ax).partition("e")
    exp10 = int(exp) if exp else 0
    whole, _, frac = mant.partition(".")
    digits = (whole + frac).lstrip("0")
    lead = len(whole.lstrip("0")) if whole.strip("0") else -(len(frac) - len(frac.lstrip("0")))
    digits = digits.rstrip("0") or "0"
    return digits, lead + exp10


@F.pandas_udf(T.StringType())
def _java_double_udf(values: pd.Series, missing: pd.Series) -> pd.Series:
    return pd.Series(["null" if m else java_double(float(v)) for v, m in zip(values, missing)], dtype=object)


def java_double_text(col: str):
    """Column form of :func:`java_double` (nulls and NaN stay distinct)."""
    return _java_double_udf(F.col(col), F.col(col).isNull())
