"""Expressions with the shop's own meaning: cart days, lines, names, buckets and bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Price bands of the catalog reports: (upper bound exclusive, label); prices from 200 up are '$200+'.
PRICE_BANDS = [(25, "Under $25"), (50, "$25-$49"), (100, "$50-$99"), (200, "$100-$199")]
TOP_PRICE_BAND = "$200+"

# Cart size buckets by number of lines: (line counts, label); anything else is '6+ items'.
SIZE_BUCKETS = [((1,), "1 item"), ((2,), "2 items"), ((3,), "3 items"), ((4, 5), "4-5 items")]
OTHER_SIZE_BUCKET = "6+ items"


def cart_day(date: Column) -> Column:
    """The calendar day written in an ISO cart time (its first 10 characters); zone ignored."""
    return F.try_to_date(F.substring(date, 1, 10), "yyyy-MM-dd")


def cart_time(date: Column) -> Column:
    """The clock time written in an ISO cart time (its first 19 characters); zone ignored."""
    return F.substring(date, 1, 19).try_cast("timestamp_ntz")


def line_count(products: Column) -> Column:
    """Number of lines of a cart; null for a null list."""
    return F.when(products.isNotNull(), F.size(products))


def customer_name(first: Column, last: Column) -> Column:
    """First name, a space, last name; null when either part is null."""
    return F.concat(first, F.lit(" "), last)


def price_band(price: Column) -> Column:
    """Price band label; a null price falls through to the top band."""
    expr = None
    for bound, label in PRICE_BANDS:
        expr = (F.when(price < bound, F.lit(label)) if expr is None
                else expr.when(price < bound, F.lit(label)))
    return expr.otherwise(F.lit(TOP_PRICE_BAND))


def size_bucket(lines: Column) -> Column:
    """Cart size label by line count; empty carts and null lists fall to the last bucket."""
    expr = None
    for counts, label in SIZE_BUCKETS:
        cond = lines.isin(*counts)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(OTHER_SIZE_BUCKET))
