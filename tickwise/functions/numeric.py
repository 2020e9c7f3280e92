"""Numeric helpers: safe correlation, clamping, rounding and keyed noise."""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F


def clamp(x: Column, low: float, high: float) -> Column:
    """Clamp ``x`` to ``[low, high]``; NULL stays NULL and NaN stays NaN."""
    return F.when(x.isNull() | F.isnan(x), x).otherwise(
        F.greatest(F.least(x, F.lit(high)), F.lit(low))
    )


# A side whose squared deviations are below this fraction of n * mean^2 (a
# coefficient of variation under 1e-10) is treated as constant: its spread is
# floating-point noise from averaging equal values, not variation.
FLAT_RELATIVE_VARIANCE = 1e-20


def pearson(x: Column | str, y: Column | str, window: WindowSpec | None = None) -> Column:
    """Pearson correlation that never throws.

    Only pairs where both values are non-NULL count.  Fewer than two pairs or
    zero variance on either side give NULL (a plain ``corr`` raises a division
    by zero under ANSI mode); a spread that is only rounding noise counts as
    zero variance.  The result is clamped to [-1, 1] to absorb rounding.  With
    ``window`` it is evaluated over that window frame.
    """
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    parts = {
        "sxy": F.regr_sxy(y, x),
        "sxx": F.regr_sxx(y, x),
        "syy": F.regr_syy(y, x),
        "n": F.regr_count(y, x),
        "mx": F.regr_avgx(y, x),
        "my": F.regr_avgy(y, x),
    }
    if window is not None:
        parts = {k: v.over(window) for k, v in parts.items()}
    eps = F.lit(FLAT_RELATIVE_VARIANCE)
    varies_x = parts["sxx"] > parts["n"] * parts["mx"] * parts["mx"] * eps
    varies_y = parts["syy"] > parts["n"] * parts["my"] * parts["my"] * eps
    raw = F.when(
        varies_x & varies_y, F.try_divide(parts["sxy"], F.sqrt(parts["sxx"] * parts["syy"]))
    )
    return clamp(raw, -1.0, 1.0)


def round_half_up(x: Column, scale: int) -> Column:
    """Round half away from zero, through six decimals first.

    Going through ``decimal(38,6)`` makes a double such as 2.675 (stored as
    2.67499999...) round like the written number, in every engine.
    """
    return F.round(x.try_cast("decimal(38,6)"), scale).cast("double")


def implied_sentiment(daily_return: Column, gain: float = 15.0, cap: float = 0.95) -> Column:
    """Return-implied sentiment: ``gain * return`` clamped to ``[-cap, cap]``."""
    return clamp(daily_return * F.lit(gain), -cap, cap)


def keyed_noise(seed: Column | str | int, *keys: Column, amplitude: float = 0.1) -> Column:
    """Uniform noise in ``[-amplitude, amplitude]`` that depends only on the keys.

    The first eight hex digits of an MD5 of the seed and keys give a number in
    [0, 1); the same seed and keys always give the same noise, however the data
    is partitioned.
    """
    seed_col = seed if isinstance(seed, Column) else F.lit(str(seed))
    text = F.concat_ws("|", seed_col.cast("string"), *[k.cast("string") for k in keys])
    unit = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(2.0**32)
    return (unit * 2.0 - 1.0) * F.lit(amplitude)
