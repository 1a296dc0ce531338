"""Publish the seven reports and run ad hoc SQL queries."""

from collections.abc import Mapping
from datetime import date, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from mealmill.analytics.reports import REPORTS, all_reports, stack_reports
from mealmill.operators.ranking import with_stored_position
from mealmill.session import run_concurrently
from mealmill.sources.lake import Lake
from mealmill.sources.scratch import materialise, scratch_scope

ORDERS_VIEW = "warehouse_orders"


class Edition(NamedTuple):
    """The output path of one run and its persisted reports, keyed by name."""

    path: str
    stored: dict[str, DataFrame]

    def reports(self) -> dict[str, DataFrame]:
        """Return each report with its own schema and sort order."""
        return {
            name: df.orderBy(REPORTS[name].order()) for name, df in self.stored.items()
        }

    def stacked(self) -> DataFrame:
        """Union all reports into one DataFrame with ``report``, ``position`` and ``label``."""
        return stack_reports(
            {
                name: with_stored_position(df, "position")
                for name, df in self.stored.items()
            }
        )


def publish_reports(orders: DataFrame, output_dir: str) -> Edition:
    """Write the seven order reports to ``<output_dir>/<run timestamp>/<report>``."""
    spark = orders.sparkSession
    path = f"{output_dir}/{datetime.now():%Y%m%d_%H%M%S_%f}"
    with scratch_scope(spark):
        reports = all_reports(orders)
        writes = [
            partial(materialise, df, f"{path}/{name}") for name, df in reports.items()
        ]
        return Edition(path, dict(zip(reports, run_concurrently(spark, *writes))))


def publish_lake_reports(lake: Lake, day: date | None = None) -> Edition:
    """Publish the reports for the whole warehouse table or for a single date partition."""
    orders = lake.orders.read_day(day) if day else lake.orders.read()
    return publish_reports(orders, lake.path(f"reports/{day or 'all'}"))


def run_sql(
    orders: DataFrame, statement: str, parameters: Mapping[str, object] | None = None
) -> DataFrame:
    """Run a Spark SQL statement with the orders registered as the ``warehouse_orders`` temp view.

    Parameters are bound to ``:name`` markers and never interpolated into the SQL text.
    """
    orders.createOrReplaceTempView(ORDERS_VIEW)
    return orders.sparkSession.sql(statement, args=dict(parameters or {}))
