"""Exact money arithmetic in decimals with nine fractional digits."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money per row; 19 integer digits remain, enough for any invoice.
MONEY = "decimal(28,9)"
# Money summed over many rows.
MONEY_SUM = "decimal(38,9)"


def to_money(x: Column) -> Column:
    """A float amount as an exact decimal, rounded half up to 9 places."""
    return x.cast(MONEY)


def net_of_vat(gross: Column, vat_rate: Decimal) -> Column:
    """Net amount of a gross one: gross / rate, 0 when gross <= 0, NULL for NULL."""
    net = F.round(gross / F.lit(vat_rate), 9).cast(MONEY)
    return F.when(gross.isNull(), F.lit(None).cast(MONEY)).when(gross <= 0, F.lit(0).cast(MONEY)).otherwise(net)


def gross_of_vat(net: Column, vat_rate: Decimal) -> Column:
    """Gross amount of a net one, rounded to 9 places; negatives are kept."""
    return F.round(net * F.lit(vat_rate), 9).cast(MONEY)


def weighted_count(count: Column, turnover: Column) -> Column:
    """Purchases per 1,000 of turnover, to 2 places; NULL unless turnover > 0.

    The ratio is first rounded to 9 places, as the warehouse's decimal type
    does, then scaled and rounded half away from zero.
    """
    ratio = F.round(count.cast("decimal(20,0)") / turnover, 9)
    scaled = F.round(ratio * F.lit(Decimal(1000)), 2).cast("decimal(38,2)")
    return F.when(turnover > 0, scaled)
