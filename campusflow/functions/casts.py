"""Safe casts from the text values carried by change feeds.

Change rows carry every field as text; these helpers turn that text into
typed columns, giving null (never an error) when it does not convert.
Numeric text is read by value, so ``"605"``, ``"605.0"`` and ``"6.05E2"``
are the same id.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(16,2)"
MONEY_SUM = "decimal(20,2)"


def to_bigint(c: Column) -> Column:
    """Integral numeric text to bigint; null for text that is not a whole number."""
    exact = c.try_cast("bigint")
    dec = c.try_cast("decimal(38,6)")
    integral = F.when(dec == F.floor(dec), dec.try_cast("bigint"))
    return F.coalesce(exact, integral)


def to_int(c: Column) -> Column:
    return to_bigint(c).try_cast("int")


def to_money(c: Column) -> Column:
    """Numeric text to decimal(16,2), cents kept."""
    return c.try_cast(MONEY)


def to_double(c: Column) -> Column:
    return c.try_cast("double")


def canonical_key(c: Column) -> Column:
    """Key text compared by value: whole numbers are written without decimals."""
    return F.coalesce(to_bigint(c).cast("string"), c)
