"""Response source that replays logged responses without network access."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocensus.operators.keyed import get_latest_by_key
from velocensus.schemas import RESPONSE_ORDER
from velocensus.sources.inputs import Inputs
from velocensus.sources.services import Endpoints


@dataclass(frozen=True)
class RecordedResponseSource:
    """A response source that returns the latest logged response for each URL, successful or not.

    Replayed responses keep their original ``fetched_at``, so they are not mistaken for fresh ones.
    """

    inputs: Inputs
    endpoints: Endpoints = Endpoints()
    kinds: Sequence[str] = ("page", "directory", "detail", "weather")

    def __call__(self, requests: DataFrame) -> DataFrame:
        logged_responses = reduce(DataFrame.unionByName, map(self._log, self.kinds))
        latest_responses = get_latest_by_key(
            logged_responses, ["url", "kind"], RESPONSE_ORDER
        )
        return requests.join(latest_responses, ["url", "kind"], "left").selectExpr(
            "url",
            "kind",
            "coalesce(fetched_at, convert_timezone('UTC', localtimestamp())) AS fetched_at",
            "status",
            "body",
        )

    def _log(self, kind: str) -> DataFrame:
        match kind:
            case "page":
                log, url = self._page_log(), F.col("url")
            case "directory":
                log = self.inputs.table("directory_responses")
                log = log.withColumnRenamed("poll_id", "response_id")
                url = self.endpoints.directory_url()
            case "detail":
                log = self.inputs.table("detail_responses")
                url = self.endpoints.detail_url()
            case "weather":
                log = self.inputs.table("weather_responses")
                url = self.endpoints.weather_url()
            case _:
                raise ValueError(f"No log holds requests of the kind {kind!r}.")
        request_columns = [url.alias("url"), F.lit(kind).alias("kind")]
        return log.select(*request_columns, *RESPONSE_ORDER, "status", "body")

    def _page_log(self) -> DataFrame:
        return self.inputs.table("city_pages").selectExpr(
            "url",
            "fetched_at",
            "page_id AS response_id",
            "if(html IS NULL, NULL, 200) AS status",
            "html AS body",
        )
