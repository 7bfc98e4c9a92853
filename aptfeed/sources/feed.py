"""Fetch feed requests in parallel on the executors and store the responses.

The request set is a DataFrame; ``fetch_responses`` spreads it over
``parallelism`` partitions and each task fetches its requests in turn, so the
partition count caps how many requests run at once. Each task reads a host's
``robots.txt`` once and skips disallowed URLs with an error instead of
fetching them.

Fetching has side effects, and Spark may run a task again (retries, lost
executors, repeated actions). ``fetch_and_store`` therefore writes the
responses to the response store at once; later jobs parse the stored rows and
never fetch again.
"""

from __future__ import annotations

import urllib.error
import urllib.parse
import urllib.request
import urllib.robotparser
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aptfeed.schemas import FEED_COLUMNS, FEED_SCHEMA, REQUEST_COLUMNS

USER_AGENT = "aptfeed"


DISALLOW_ALL = "User-agent: *\nDisallow: /"
YIELD_ROWS = 16  # responses that a task holds before it hands them on


class HttpTransport:
    """Plain HTTP GET with a timeout; robots rules read from the host's ``/robots.txt``."""

    def __init__(self, timeout: float = 30.0, user_agent: str = USER_AGENT):
        self.timeout = timeout
        self.user_agent = user_agent

    def robots_txt(self, root: str) -> str | None:
        """The robots file of a site root (``scheme://host``), or None if there is none.

        Only a 4xx answer says that. If the site can't be reached or fails, nothing may be fetched.
        """
        try:
            req = urllib.request.Request(root + "/robots.txt", headers={"User-Agent": self.user_agent})
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                return resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as e:
            return None if 400 <= e.code < 500 else DISALLOW_ALL
        except Exception:
            return DISALLOW_ALL

    def get(self, request: dict) -> tuple[int | None, str | None, str | None]:
        """``(http_status, body, error)`` for one request row; body only on HTTP 200."""
        req = urllib.request.Request(request["url"], headers={"User-Agent": self.user_agent})
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                status = resp.status
                text = resp.read().decode("utf-8", errors="replace")
                return (status, text, None) if status == 200 else (status, None, f"HTTP {status}")
        except urllib.error.HTTPError as e:
            return e.code, None, f"HTTP {e.code}"
        except Exception as e:
            return None, None, f"{type(e).__name__}: {e}"


def _site_root(url: str) -> str:
    parts = urllib.parse.urlsplit(url)
    return f"{parts.scheme}://{parts.netloc}"


def _response_frame(rows: list[dict]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=REQUEST_COLUMNS + ["http_status", "body", "error", "fetched_at"])
    frame["http_status"] = frame["http_status"].astype("Int32")
    return frame


def _fetch_partition(transport, obey_robots: bool, user_agent: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rules: dict[str, urllib.robotparser.RobotFileParser | None] = {}
        for batch in batches:
            out = []
            for request in batch.to_dict("records"):
                if len(out) == YIELD_ROWS:
                    yield _response_frame(out)
                    out = []
                status, body, error = None, None, None
                allowed = True
                if obey_robots:
                    root = _site_root(request["url"])
                    if root not in rules:
                        text = transport.robots_txt(root)
                        parser = None
                        if text is not None:
                            parser = urllib.robotparser.RobotFileParser()
                            parser.parse(text.splitlines())
                        rules[root] = parser
                    parser = rules[root]
                    allowed = parser is None or parser.can_fetch(user_agent, request["url"])
                if allowed:
                    status, body, error = transport.get(request)
                else:
                    error = "disallowed by robots.txt"
                fetched = pd.Timestamp.now(tz="UTC")
                out.append({**{c: request[c] for c in REQUEST_COLUMNS},
                            "http_status": status, "body": body, "error": error, "fetched_at": fetched})
            yield _response_frame(out)

    return run


def fetch_responses(
    requests: DataFrame,
    transport=None,
    parallelism: int = 16,
    obey_robots: bool = True,
    user_agent: str = USER_AGENT,
) -> DataFrame:
    """One response row per request: request columns, ``http_status``, ``body``, ``error``, ``fetched_at``.

    ``resp_id`` is a 64-bit hash of the URL and fetch time. ``transport`` must
    be picklable (it runs on executors) and offer ``get(request_row)`` and
    ``robots_txt(site_root)``; the default fetches over HTTP.
    """
    transport = transport or HttpTransport(user_agent=user_agent)
    out_schema = ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in FEED_SCHEMA.fields if f.name != "resp_id"
    )
    fetched = requests.repartition(parallelism).mapInPandas(
        _fetch_partition(transport, obey_robots, user_agent), out_schema
    )
    return fetched.select(
        F.xxhash64("url", "fetched_at").alias("resp_id"),
        *REQUEST_COLUMNS, "http_status", "body", "error",
        "fetched_at",
    ).select(*FEED_COLUMNS)


def fetch_and_store(requests: DataFrame, store: str, **kwargs) -> DataFrame:
    """Fetch every request, append the responses to the store at once, and return the stored rows."""
    fetch_responses(requests, **kwargs).write.mode("append").parquet(store)
    return requests.sparkSession.read.parquet(store)
