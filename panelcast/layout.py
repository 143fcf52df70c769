"""The roles that a panel's columns play."""

from dataclasses import dataclass, replace

from pyspark.sql import Window, WindowSpec

CALENDAR_COLUMNS = ("day", "month", "year")
NOISE_COLUMN = "random_number"
FORECAST_COLUMN = "fc_base_units"
DEFAULT_HORIZON = 18
DEFAULT_SEED = 42


@dataclass(frozen=True)
class Layout:
    """Which columns of a long table name a series, date it, hold its values and explain them."""

    keys: tuple[str, ...]
    target: str
    regressors: tuple[str, ...] = (*CALENDAR_COLUMNS, NOISE_COLUMN)
    date: str = "date"
    period: int = 52

    def with_regressors(self, *regressors: str) -> "Layout":
        """Return the same layout with other regressors."""
        return replace(self, regressors=regressors)

    def all_rows(self) -> WindowSpec:
        """Return the window over one series. With one row per date, the calendar bounds its size."""
        return Window.partitionBy(*self.keys)

    def in_time_order(self) -> WindowSpec:
        """Return the window over one series by date."""
        return self.all_rows().orderBy(self.date)

    def whole_series(self) -> WindowSpec:
        """Return `all_rows` in a form that shares one pass with the windows of `in_time_order`."""
        return self.in_time_order().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

    def so_far(self) -> WindowSpec:
        """Return the window from a series' first row through the current one."""
        return self.in_time_order().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )


STORE_LAYOUT = Layout(keys=("store_number",), target="total_sales")
PRODUCT_LAYOUT = Layout(keys=("unique_id",), target="base_units")
