"""Display text for the period summary."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def change_text(pct: Column) -> Column:
    """Signed percent text: ``+`` only above zero, shortest decimal, then ``%``.

    ``pct`` is already rounded to two places, so its shortest round-trip form
    has at most two decimals; the decimal cast gives it without an exponent.
    """
    plain = F.regexp_replace(
        F.regexp_replace(pct.try_cast("decimal(38,2)").cast("string"), r"0+$", ""), r"\.$", ""
    )
    sign = F.when(pct > 0, F.lit("+")).otherwise(F.lit(""))
    return F.when(pct.isNotNull(), F.concat(sign, plain, F.lit("%")))


def currency_text(price: Column) -> Column:
    """Price in reais with exactly two decimals and no grouping, e.g. ``R$ 12.50``."""
    return F.concat(F.lit("R$ "), price.cast("decimal(38,2)").cast("string"))
