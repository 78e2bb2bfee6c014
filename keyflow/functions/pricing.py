"""Line-item pricing for purchase orders.

Every line item of an order gains a ``price`` and a ``retailPrice``.  The price
is a deterministic function of the order id, the item's position and its SKU,
spread uniformly over 0.00 to 99.99, so that a replayed micro-batch prices an
order exactly as the first attempt did.  The retail price is a 10 % markup
rounded down to the cent, computed in doubles in a fixed order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Multipliers of the price mix: order id, 0-based item position, numeric SKU.
ORDER_MULTIPLIER = 7919
POSITION_MULTIPLIER = 104729
SKU_MULTIPLIER = 31
PRICE_CENTS_MODULUS = 10000
RETAIL_MARKUP = 1.10


def assign_price(order_id: Column, position: Column, sku: Column) -> Column:
    """((orderId*7919 + position*104729 + sku*31) mod 10000) / 100 as a double.

    The modulus is taken as a non-negative remainder so negative ids still land
    in 0.00..99.99."""
    mix = (
        order_id.cast("bigint") * ORDER_MULTIPLIER
        + position.cast("bigint") * POSITION_MULTIPLIER
        + sku.cast("bigint") * SKU_MULTIPLIER
    )
    return F.pmod(mix, F.lit(PRICE_CENTS_MODULUS)).cast("double") / F.lit(100.0)


def retail_price(price: Column) -> Column:
    """floor(price * 1.10 * 100) / 100, all in doubles and in that order."""
    return F.floor(price * F.lit(RETAIL_MARKUP) * F.lit(100.0)).cast("double") / F.lit(100.0)


def price_line_items(order_id: Column, items: Column) -> Column:
    """Add price and retailPrice to each item of an array<struct<sku, quantity>>,
    keeping item order; runs inside the row, with no explode and no shuffle."""

    def priced(item: Column, pos: Column) -> Column:
        price = assign_price(order_id, pos, item["sku"].cast("int"))
        return F.struct(
            item["sku"].alias("sku"),
            item["quantity"].alias("quantity"),
            price.alias("price"),
            retail_price(price).alias("retailPrice"),
        )

    return F.transform(items, priced)
