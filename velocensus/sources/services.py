"""Service endpoints and the interface for fetching responses to a DataFrame of requests."""

from collections.abc import Callable
from dataclasses import dataclass
from string import Formatter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velocensus.functions.numbers import format_positional

TOO_MANY_REQUESTS = 429

RESPONSE_SCHEMA = (
    "url STRING, kind STRING, fetched_at TIMESTAMP_NTZ, status INT, body STRING"
)

# Maps rows of distinct ``url`` and ``kind`` to one RESPONSE_SCHEMA row each. ``kind`` is page,
# directory, detail or weather. ``status`` and ``body`` are null if no response was received.
ResponseSource = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Endpoints:
    """URL templates without credentials, which are added at request time."""

    directory: str = "https://bikes.example/feeds/{feed_id}"
    detail: str = "https://bikes.example/networks/{network_id}"
    weather: str = "https://weather.example/weather?lat={lat}&lon={lon}&units=imperial"

    def directory_url(self) -> Column:
        """Build the directory URL from the ``feed_id`` column."""
        return _render_template(self.directory, feed_id=F.col("feed_id").cast("string"))

    def detail_url(self) -> Column:
        """Build the network detail URL from the ``network_id`` column."""
        return _render_template(self.detail, network_id=F.col("network_id"))

    def weather_url(self) -> Column:
        """Build the weather URL from the ``lat`` and ``lon`` columns."""
        coordinates = {name: format_positional(F.col(name)) for name in ("lat", "lon")}
        return _render_template(self.weather, **coordinates)


def _render_template(template: str, **values: Column) -> Column:
    segments = []
    for literal, field, _, _ in Formatter().parse(template):
        segments += [F.lit(literal), values[field]] if field else [F.lit(literal)]
    return F.concat(*segments)
