"""Response source that sends HTTP requests from the executors."""

import os
import time
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from http.client import HTTPException
from itertools import batched
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.parse import quote, urlsplit
from urllib.request import Request, urlopen

import pandas as pd
from pyspark.sql import DataFrame

from velocensus.session import register_module_by_value
from velocensus.sources.services import RESPONSE_SCHEMA, TOO_MANY_REQUESTS

register_module_by_value(__name__)

_RESPONSES_PER_BATCH = 100
_URL_SAFE_CHARACTERS = "%/:=&?~+!$,;'@()*[]"


class HttpResponse(NamedTuple):
    """The result of one HTTP request. ``status`` is None if no response was received."""

    status: int | None = None
    body: str | None = None
    retry_after: float | None = None


class ApiKey(NamedTuple):
    """A query parameter whose value each executor reads from an environment variable."""

    parameter: str
    variable: str


def http_get(url: str, timeout: float = 30.0) -> HttpResponse:
    """Send one GET request. HTTP error statuses are returned rather than raised."""
    try:
        if urlsplit(url).scheme not in ("http", "https"):
            return HttpResponse()
        request = Request(
            quote(url, safe=_URL_SAFE_CHARACTERS), headers={"User-Agent": "velocensus"}
        )
        try:
            response = urlopen(request, timeout=timeout)
        except HTTPError as error:
            response = error
        with response:
            body = response.read().decode(
                response.headers.get_content_charset("utf-8"), "replace"
            )
            retry_after = response.headers.get("Retry-After", "")
            return HttpResponse(
                response.status,
                body,
                float(retry_after) if retry_after.isdecimal() else None,
            )
    except (OSError, HTTPException, LookupError, ValueError):
        return HttpResponse()


@dataclass(frozen=True)
class LiveResponseSource:
    """A response source that calls the live services.

    At most ``connections`` requests run concurrently, each followed by a delay of ``pause``
    seconds. A request that is rate-limited or gets no response is tried up to ``attempts`` times,
    using ``Retry-After`` if provided and exponential backoff otherwise. If all attempts fail, the
    last result is returned.

    ``api_keys`` maps each request kind that needs authentication to its API key. Keys are never
    stored in rows: they are added at request time and redacted from response bodies.
    """

    connections: int = 8
    pause: float = 0.0
    attempts: int = 3
    longest_wait: float = 60.0
    api_keys: Mapping[str, ApiKey] = field(default_factory=dict)
    transport: Callable[[str], HttpResponse] = http_get

    def __call__(self, requests: DataFrame) -> DataFrame:
        repartitioned = requests.select("url", "kind").repartition(
            self.connections, "url"
        )
        return repartitioned.mapInPandas(self.answer, RESPONSE_SCHEMA)

    def answer(self, batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Send one partition's requests sequentially and yield batches of responses."""
        requests = (row for batch in batches for row in batch.itertuples(index=False))
        for chunk in batched(requests, _RESPONSES_PER_BATCH):
            yield pd.DataFrame([self._answer_one(url, kind) for url, kind in chunk])

    def _answer_one(self, url: str, kind: str) -> tuple:
        key = self.api_keys.get(kind)
        response = self._ask_with_key(url, key) if key else self._ask(url)
        return (
            url,
            kind,
            datetime.now(UTC).replace(tzinfo=None),
            response.status,
            response.body,
        )

    def _ask_with_key(self, url: str, key: ApiKey) -> HttpResponse:
        secret = os.environ.get(key.variable)
        if not secret:
            raise RuntimeError(f"The environment variable {key.variable} is not set.")
        encoded = quote(secret, safe="")
        response = self._ask(
            f"{url}{'&' if '?' in url else '?'}{key.parameter}={encoded}"
        )
        if response.body is None:
            return response
        return response._replace(
            body=response.body.replace(secret, "[key]").replace(encoded, "[key]")
        )

    def _ask(self, url: str) -> HttpResponse:
        response = self.transport(url)
        for retry in range(self.attempts - 1):
            if response.status not in (None, TOO_MANY_REQUESTS):
                break
            time.sleep(min(response.retry_after or 2.0**retry, self.longest_wait))
            response = self.transport(url)
        time.sleep(self.pause)
        return response
