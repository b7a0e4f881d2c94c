"""Per-session requests to the live-timing API, run on the executors.

The session keys stay a DataFrame: they are spread over ``partitions`` tasks
(which bounds how many requests run at once) and each task calls the
transport for its keys inside ``mapInPandas``.  A request is Python I/O, so this
is the one place Python runs per key; everything after it (parsing, choosing
the latest response, staging) is Spark SQL over the landed responses.

Responses must be landed (written) before they are parsed: a task retry or a
second action on an unlanded fetch would call the API again and could see a
different answer.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: One attempt: ``(http_status, body, error)``; body is null on failure.
Response = tuple[int, "str | None", "str | None"]
Transport = Callable[[str], Response]

RESPONSE_SCHEMA = (
    "session_key bigint, endpoint string, url string, fetched_at timestamp, "
    "http_status int, body string, error string"
)
RESPONSE_COLUMNS = ["request_id", "endpoint", "url", "session_key", "fetched_at", "http_status", "body", "error"]


def request_url(endpoint: str, session_key: int) -> str:
    return f"/v1/{endpoint}?session_key={session_key}"


def fetch_by_key(keys: DataFrame, endpoint: str, transport: Transport, partitions: int = 8) -> DataFrame:
    """One attempt per distinct session key, in the layout of the landed
    responses (request id, endpoint, url, key, time, status, body, error).
    A failed request yields its error, never data.  Each response leaves the task as
    it arrives, so none waits in memory for the others."""

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key in batch["session_key"]:
                url = request_url(endpoint, int(key))
                try:
                    status, body, error = transport(url)
                except Exception as err:  # a transport failure is an attempt that failed
                    status, body, error = 0, None, f"{type(err).__name__}: {err}"
                row = (int(key), endpoint, url, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
                       int(status), body, error)
                yield pd.DataFrame([row], columns=["session_key", "endpoint", "url", "fetched_at",
                                                   "http_status", "body", "error"])

    distinct_keys = keys.select("session_key").filter(F.col("session_key").isNotNull()).distinct()
    attempts = distinct_keys.repartition(partitions).mapInPandas(fetch, RESPONSE_SCHEMA)
    return attempts.withColumn("request_id", F.xxhash64("url", "fetched_at")).select(*RESPONSE_COLUMNS)
