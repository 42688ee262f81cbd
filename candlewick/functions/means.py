"""Exact price means using fixed-point arithmetic.

A floating-point average of a constant price has rounding error in its last digit, which is enough
to trigger a false moving average crossover. Prices are therefore rounded to 8 decimals and summed
exactly. The integer and fractional parts are summed as two 64-bit integers, which cannot overflow
for daily bars over the supported date range and are much cheaper than wide decimals.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, try_divide

PRICE_LIMIT = 10**12
MAX_LENGTH = 999_999

_PRICE_SCALE = 10**8

# Below this limit, a price with 8 decimals has at most 15 digits, which fits double precision.
_FAST_PATH_PRICE_LIMIT = 10**7


def is_averageable(price: Column) -> Column:
    """Check that a price can be averaged: a number with magnitude below ``PRICE_LIMIT``."""
    return F.abs(price) < PRICE_LIMIT


def price_terms(price: str) -> list[Column]:
    """Return a price's integer, fraction and count terms for a :class:`Mean`; zeros if excluded.

    The fraction is rounded half up. Most prices need no rounding and skip the slow decimal cast.
    """
    scaled_price = f"rint({price} * {_PRICE_SCALE})"
    needs_no_rounding = f"abs({price}) < {_FAST_PATH_PRICE_LIMIT} AND {scaled_price} / {_PRICE_SCALE} = {price}"
    rounded_fraction = (
        f"(CAST({price} AS decimal(20, 8)) - bigint({price})) * {_PRICE_SCALE}"
    )
    fraction = f"if({needs_no_rounding}, bigint({scaled_price}) % {_PRICE_SCALE}, bigint({rounded_fraction}))"
    terms = (f"bigint({price})", fraction, "1")
    return [expr(f"if(abs({price}) < {PRICE_LIMIT}, {term}, 0)") for term in terms]


@dataclass(frozen=True)
class Mean:
    """A mean stored in three DataFrame columns as the sums of its :func:`price_terms`."""

    name: str

    @property
    def columns(self) -> tuple[str, str, str]:
        """The column names for the integer sum, the fraction sum and the price count."""
        return f"{self.name}_whole", f"{self.name}_fraction", f"{self.name}_count"

    def count(self) -> Column:
        """Return the number of prices."""
        return col(self.columns[-1])

    def sum(self) -> Column:
        """Return the sum of the prices as a double."""
        return expr(f"{self._units('double')} / {_PRICE_SCALE}")

    def value(self) -> Column:
        """Return the mean as a double, or null if there are no prices."""
        return try_divide(self.sum(), self.count())

    def exceeds(self, other: "Mean") -> Column:
        """Check whether this mean is strictly greater; false if either has no prices."""
        return self._compare(">", other)

    def equals(self, other: "Mean") -> Column:
        """Check whether both means are exactly equal, or both have no prices."""
        return ((self.count() > 0) == (other.count() > 0)) & self._compare("=", other)

    def _compare(self, operator: str, other: "Mean") -> Column:
        """Compare cross-multiplied sums and counts as doubles, or as decimals if nearly equal."""
        left = self._scaled(other, "double")
        right = other._scaled(self, "double")
        exact_operands = [
            self._scaled(other, "decimal(19, 0)"),
            other._scaled(self, "decimal(19, 0)"),
        ]
        exceeds_tolerance = f"abs({left} - {right}) > 1e-12 * abs({left})"
        return expr(
            f"if({exceeds_tolerance}, {left} {operator} {right}, {operator.join(exact_operands)})"
        )

    def _scaled(self, other: "Mean", sql_type: str) -> str:
        return f"({self._units(sql_type)} * {other.columns[-1]})"

    def _units(self, sql_type: str) -> str:
        whole_col, fraction_col, _ = self.columns
        return f"(CAST({whole_col} AS {sql_type}) * {_PRICE_SCALE} + {fraction_col})"
