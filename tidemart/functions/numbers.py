"""Numeric expressions for string IDs, monetary amounts and counts."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def parse_id_sql(text: str) -> str:
    """Return ``parse_id`` as a SQL string, for use inside a larger expression."""
    bigint_sql = f"try_cast({text} AS BIGINT)"
    return f"if(CAST({bigint_sql} AS STRING) = {text}, {bigint_sql}, NULL)"


def parse_id(text: str) -> Column:
    """Parse a canonical decimal string as an integer: "7" is valid, while "007" and " 7" yield null."""
    return expr(parse_id_sql(text))


def cents(amount: str) -> Column:
    """Convert an amount to integer cents so that sums and comparisons are exact. Null becomes 0."""
    return expr(f"try_cast(round(coalesce({amount}, 0) * 100) AS BIGINT)")


def total(value: str) -> Column:
    """Sum ``value`` over a group, treating nulls as 0. The sum is null only on overflow."""
    return expr(f"try_sum(coalesce({value}, 0))")


def floor_div(value: str, divisor: int) -> Column:
    """Divide and round towards negative infinity. Exact over the full ``BIGINT`` range."""
    return expr(f"({value}) DIV {divisor} - if(({value}) % {divisor} < 0, 1, 0)")
