"""Exact money arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.schemas import LARGE_PRICE_TYPE, MONEY_TYPE, PRICE_TYPE


def rounded_price(c: Column | str = "UnitPrice") -> Column:
    """Price as an exact decimal with four places, rounded half-up; NaN and infinities become null."""
    col = F.col(c) if isinstance(c, str) else c
    return col.try_cast(PRICE_TYPE)


def line_total(price: Column | str = "UnitPrice", quantity: Column | str = "Quantity") -> Column:
    """Rounded unit price times quantity as decimal(38,4); null when either side is null.

    Prices of 1e14 and more need a wider type, which is slower, so only lines
    without a total in the usual one try it.
    """
    qty = F.col(quantity) if isinstance(quantity, str) else quantity
    col = F.col(price) if isinstance(price, str) else price
    large = F.try_multiply(col.try_cast(LARGE_PRICE_TYPE), qty)
    return F.coalesce(rounded_price(price) * qty, large).cast(MONEY_TYPE)
