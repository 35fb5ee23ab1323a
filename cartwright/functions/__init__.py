"""Column expressions shared by the jobs. All are built-in Spark expressions (no UDFs)."""

from cartwright.functions.exact import UNITS, half_up_quotient, round_ratio, round_units, to_units
from cartwright.functions.shop import (
    cart_day, cart_time, customer_name, line_count, price_band, size_bucket,
)

__all__ = [
    "UNITS", "half_up_quotient", "round_ratio", "round_units", "to_units",
    "cart_day", "cart_time", "customer_name", "line_count", "price_band", "size_bucket",
]
