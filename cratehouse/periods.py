"""Calendar year ranges and the warehouse's default reporting periods."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Years:
    """A range of calendar years from ``first`` to ``last``, inclusive."""

    first: int
    last: int

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"the first year, {self.first}, lies after the last, {self.last}"
            )

    def __len__(self) -> int:
        return self.last - self.first + 1

    @property
    def start(self) -> date:
        """The first day of the range."""
        return date(self.first, 1, 1)

    @property
    def end(self) -> date:
        """The last day of the range."""
        return date(self.last, 12, 31)

    def holds(self, date_col: str) -> Column:
        """Check whether ``date_col`` is within the range, in a form that supports predicate pushdown."""
        return F.expr(
            f"{date_col} >= DATE'{self.start}' AND {date_col} <= DATE'{self.end}'"
        )


CALENDAR_YEARS = Years(2000, 2009)
SALES_YEARS = Years(2006, 2009)
STOCK_YEARS = Years(2002, 2004)

# The target quarter for forecasts.
PLANNING_MONTHS = (date(2011, 1, 1), date(2011, 2, 1), date(2011, 3, 1))
