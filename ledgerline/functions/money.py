"""Money expressions.

Amounts are ``decimal(15,2)``; arithmetic stays in decimal so that sums are
exact and independent of the order in which partial sums are combined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def discounted_price(price: Column | str = "l_extendedprice",
                     discount: Column | str = "l_discount") -> Column:
    """``price * (1 - discount)`` with no rounding and no tax.

    With ``decimal(15,2)`` inputs the result is ``decimal(32,4)`` and exact; a
    null discount gives null, which a later ``sum`` skips.
    """
    price = F.col(price) if isinstance(price, str) else price
    discount = F.col(discount) if isinstance(discount, str) else discount
    return price * (F.lit(1) - discount)
