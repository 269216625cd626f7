"""Fetch one reply per request key from a web service, in parallel with a bound.

Keys are a DataFrame of any size. They are spread over ``partitions`` tasks, and each task has several
requests open at once; all tasks together never have more than ``open_requests``. The replies are landed
once as Parquet: later steps read the landed replies, so retried or repeated actions never repeat the
requests. Parsing is left to the JSON expressions in ``quayside.functions.json``.
"""

from __future__ import annotations

import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from http.client import HTTPException

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Fetcher = Callable[[str], tuple]
REPLY_SCHEMA = "key STRING, url STRING, status INT, body STRING"


def body_text(reply) -> str | None:
    """The reply's text; null if the connection broke off before its end."""
    try:
        return reply.read().decode("utf-8", errors="replace")
    except (OSError, HTTPException):
        return None


def url_fetcher(timeout: float = 10.0, handlers: Sequence = ()) -> Fetcher:
    """GET a URL and return (status, text), whatever the status; (None, None) on timeout, no answer, an answer
    that isn't HTTP, or an impossible URL. ``file:`` URLs read a local file: 200 when present, 404 when missing.
    ``handlers`` are those of ``urllib.request``, such as for proxies and authentication."""
    opener = urllib.request.build_opener(*handlers)

    def fetch(url: str) -> tuple:
        try:
            with opener.open(url, timeout=timeout) as reply:
                return 200 if url.startswith("file:") else reply.status, body_text(reply)
        except urllib.error.HTTPError as err:
            return err.code, body_text(err)
        except urllib.error.URLError as err:
            if isinstance(err.reason, FileNotFoundError) or "No such file" in str(err.reason):
                return 404, None
            return None, None
        except (OSError, HTTPException, ValueError):
            return None, None
    return fetch


def template_url(template: str) -> Callable[[str], str]:
    """``template.format(key=<url-quoted key>)``."""
    def url(key: str) -> str:
        return template.format(key=urllib.parse.quote(key, safe=""))
    return url


def fetch_replies(keys: DataFrame, key: str, url_for: Callable[[str], str] | str, fetcher: Fetcher | None = None,
                  partitions: int = 8, timeout: float = 10.0, open_requests: int | None = None,
                  handlers: Sequence = ()) -> DataFrame:
    """(key, url, status, body) for every distinct non-null key; lazy, see ``land_replies``.

    ``url_for`` makes a key's URL, or names the column that holds it. ``open_requests`` is the limit over all
    tasks, one for each of them by default. A failed fetch gives a row like any other.
    """
    partitions = min(partitions, open_requests or partitions)
    each = (open_requests or partitions) // partitions

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        get = fetcher or url_fetcher(timeout, handlers)
        with ThreadPoolExecutor(each) as pool:
            for pdf in batches:
                urls = list(pdf["url"]) if isinstance(url_for, str) else [url_for(k) for k in pdf["key"]]
                replies = list(pool.map(get, urls))
                yield pd.DataFrame({"key": pdf["key"], "url": urls,
                                    "status": pd.array([r[0] for r in replies], dtype="Int32"),
                                    "body": pd.Series([r[1] for r in replies], dtype=object)})

    given = [F.col(url_for).alias("url")] if isinstance(url_for, str) else []
    distinct = keys.select(F.col(key).cast("string").alias("key"), *given).where("key IS NOT NULL").dropDuplicates(["key"])
    return distinct.repartition(partitions).mapInPandas(fetch_partition, REPLY_SCHEMA)


def land_replies(spark: SparkSession, keys: DataFrame, key: str, url_for: Callable[[str], str] | str, path: str,
                 fetcher: Fetcher | None = None, partitions: int = 8, timeout: float = 10.0,
                 open_requests: int | None = None, handlers: Sequence = ()) -> DataFrame:
    """Fetch every key once, land the replies at ``path`` and return the landed rows."""
    fetch_replies(keys, key, url_for, fetcher, partitions, timeout, open_requests, handlers).write.mode(
        "overwrite").parquet(path)
    return spark.read.parquet(path)
