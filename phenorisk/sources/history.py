"""The four source tables from which all features are derived."""

from typing import NamedTuple

from pyspark.sql import DataFrame

HISTORY_TABLES = ("weather_daily", "municipalities", "plots", "captures")


class History(NamedTuple):
    """Feature inputs. A capture references a plot, a plot a municipality, and a municipality one weather station."""

    weather: DataFrame
    municipalities: DataFrame
    plots: DataFrame
    captures: DataFrame

    def of_municipalities(self, municipality_ids: DataFrame) -> "History":
        """Filter the history to yield features only for the ``municipality_id`` values in ``municipality_ids``."""
        return self._replace(
            municipalities=self.municipalities.join(
                municipality_ids, "municipality_id", "left_semi"
            ),
            plots=self.plots.join(municipality_ids, "municipality_id", "left_semi"),
        )
