"""Weather-service client: one HTTP GET per request row, run on the executors.

Requests are spread over ``concurrency`` tasks with ``mapInPandas``; each task
calls its rows one by one through a *transport*, a picklable callable
``transport(url, timeout) -> (status, body)``.  A timeout or connection error
becomes a row with a null status and body instead of failing the batch, so one
bad location never loses the others.

Because fetching has side effects, land the result (write or checkpoint it)
before deriving several outputs from it; otherwise each action would call the
service again.
"""

from __future__ import annotations

import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

Transport = Callable[[str, float], tuple[int | None, str | None]]

RESPONSE_SCHEMA = "city string, status int, body string"


def http_transport(url: str, timeout: float) -> tuple[int | None, str | None]:
    """GET ``url`` with the standard library; HTTP errors keep their status and body."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        body = err.read().decode("utf-8", errors="replace") if err.fp else None
        return err.code, body
    except (urllib.error.URLError, OSError, ValueError):
        return None, None


def _caller(transport: Transport, timeout: float):
    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            statuses, bodies = [], []
            for url in batch["url"]:
                if url is None:
                    status, body = None, None
                else:
                    try:
                        status, body = transport(url, timeout)
                    except Exception:
                        status, body = None, None
                statuses.append(status)
                bodies.append(body)
            yield pd.DataFrame({"city": batch["city"],
                                "status": pd.array(statuses, dtype="Int32"),
                                "body": bodies})
    return call


def fetch_weather(requests: DataFrame, transport: Transport = http_transport,
                  timeout: float = 10.0, concurrency: int = 8) -> DataFrame:
    """(city, status, body) for every (city, url) request row."""
    spread = requests.select("city", "url").repartition(concurrency)
    return spread.mapInPandas(_caller(transport, timeout), RESPONSE_SCHEMA)
