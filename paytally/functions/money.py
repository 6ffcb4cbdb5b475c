"""Exact money arithmetic.

Tables store money as doubles, but floating-point sums depend on the order of their terms. Amounts are
therefore summed and compared as 64-bit integers, which is exact and much cheaper than decimals.

An amount of a billion or more is most likely an error, such as a card number in the wrong column. These
amounts are summed separately, as whole cents in doubles. That is exact within double precision and avoids
integer overflow, so the data-quality rules can still report the row. Every function takes SQL expressions,
such as ``"price + freight"``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_LARGE_AMOUNT_THRESHOLD = "1e9D"


def _scale_and_round(amount: str, factor: int) -> str:
    return f"rint(({amount}) * {factor})"


def _sum_regular_amounts(amount: str, factor: int) -> str:
    return f"sum(if(abs({amount}) >= {_LARGE_AMOUNT_THRESHOLD}, 0L, bigint({_scale_and_round(amount, factor)})))"


def _sum_large_amount_cents(amount: str) -> str:
    return f"sum(if(abs({amount}) >= {_LARGE_AMOUNT_THRESHOLD}, {_scale_and_round(amount, 100)}, 0D))"


def to_cents(amount: str) -> Column:
    """Convert an amount to integer cents. Supports amounts up to about 9e16."""
    return F.expr(f"bigint({_scale_and_round(amount, 100)})")


def from_cents(cents: str) -> Column:
    """Convert whole cents to an amount."""
    return F.expr(f"({cents}) / 100D")


def round_to_cents(amount: str) -> Column:
    """Round an amount to cents, normalising negative zero to zero."""
    return from_cents(f"{_scale_and_round(amount, 100)} + 0D")


def total(amount: str, where: str | None = None) -> Column:
    """Sum whole-cent amounts exactly, optionally filtered by ``where``. Return 0 if there are no values."""
    filtered_amount = f"if({where}, {amount}, NULL)" if where else amount
    return from_cents(
        f"coalesce({_sum_regular_amounts(filtered_amount, 100)} + {_sum_large_amount_cents(filtered_amount)}, 0)"
    )


def exact_sum(amount: str) -> Column:
    """Sum amounts exactly to four decimal places, for per-order totals where fractional cents can accumulate."""
    return F.expr(
        f"{_sum_regular_amounts(amount, 10000)} / 10000D + {_sum_large_amount_cents(amount)} / 100D"
    )


def rounded_sum(amount: str) -> Column:
    """Return ``exact_sum`` rounded to cents (half away from zero), or null if there are no values."""
    scaled_sum = _sum_regular_amounts(amount, 10000)
    return from_cents(
        f"({scaled_sum} + if({scaled_sum} < 0, -50, 50)) div 100 + {_sum_large_amount_cents(amount)}"
    )
