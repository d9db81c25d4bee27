"""Fetch a DataFrame of URLs on the executors."""

import http.client
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Takes a URL and a timeout in seconds and returns the status code and body. Raises
# ``OSError`` (including ``TimeoutError``) if no response is received.
Transport = Callable[[str, float], tuple[int, str | None]]

MAX_BODY_BYTES = 1 << 28

# A task flushes a batch once it reaches either the response count or the total body length limit.
_RESPONSES_PER_BATCH = 1024
_CHARACTERS_PER_BATCH = 1 << 23
# Maximum responses buffered per connection while waiting on a slow request.
_PREFETCH_PER_CONNECTION = 8
_READ_BYTES = 1 << 16

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class BodyTooLargeError(RuntimeError):
    """A response body exceeds the size limit. Fails the job to prevent silent data loss."""


def is_success(status_code: Column) -> Column:
    """Return whether a status code is 2xx. A null status (no response) yields false."""
    return F.coalesce(status_code.between(200, 299), F.lit(False))


def http_get(
    url: str, timeout: float, max_bytes: int = MAX_BODY_BYTES
) -> tuple[int, str]:
    """Send a GET request and return the status code and body. This is the default transport.

    The timeout also covers a slowly streamed body. Unknown charsets fall back to UTF-8. A body
    larger than ``max_bytes`` raises ``BodyTooLargeError`` instead of being truncated.
    """
    if urllib.parse.urlsplit(url).scheme not in ("http", "https"):
        raise ValueError("only http and https URLs are fetched")
    deadline = time.monotonic() + timeout
    try:
        response = urllib.request.urlopen(url, timeout=timeout)
    except urllib.error.HTTPError as http_error:
        response = http_error
    with response:
        body = bytearray()
        while chunk := response.read1(_READ_BYTES):
            if time.monotonic() > deadline:
                raise TimeoutError(f"no whole answer within {timeout} seconds")
            body += chunk
            if len(body) > max_bytes:
                raise BodyTooLargeError(
                    f"the answer of {url} has more than {max_bytes} bytes"
                )
        try:
            text = body.decode(
                response.headers.get_content_charset("utf-8"), errors="replace"
            )
        except (LookupError, ValueError):
            text = body.decode("utf-8", errors="replace")
        return response.status, text


def _fetch_in_order(
    fetch_url: Callable[[str], dict], urls: Iterable[str], n_threads: int
) -> Iterator[dict]:
    """Fetch URLs concurrently with bounded prefetch, yielding responses in input order."""
    with ThreadPoolExecutor(n_threads) as pool:
        pending = deque()
        for url in urls:
            pending.append(pool.submit(fetch_url, url))
            if len(pending) == n_threads * _PREFETCH_PER_CONNECTION:
                yield pending.popleft().result()
        yield from (future.result() for future in pending)


def _to_record_batches(responses: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {"url": pa.string(), "status_code": pa.int32(), "body": pa.string()}
    )
    buffer, n_chars = [], 0
    for response in responses:
        buffer.append(response)
        n_chars += len(response["body"] or "")
        if len(buffer) == _RESPONSES_PER_BATCH or n_chars >= _CHARACTERS_PER_BATCH:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, n_chars = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def fetch_urls(
    urls: DataFrame,
    transport: Transport = http_get,
    timeout: float = 30.0,
    tasks: int | None = None,
    connections_per_task: int = 4,
) -> DataFrame:
    """Fetch each distinct ``url`` and return ``(url, status_code, is_success, body)``.

    A URL with no response gets a null status and body instead of failing the job. Concurrency is
    limited to ``tasks`` times ``connections_per_task`` requests. Every action on the result
    repeats the requests, so materialize it before reusing it.
    """

    def fetch_url(url: str) -> dict:
        try:
            status_code, body = transport(url, timeout)
        except (OSError, ValueError, http.client.HTTPException):
            status_code, body = None, None
        return {"url": url, "status_code": status_code, "body": body}

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_urls = (url for batch in batches for url in batch["url"].to_pylist())
        return _to_record_batches(
            _fetch_in_order(fetch_url, partition_urls, connections_per_task)
        )

    # URLs are small but slow to fetch, so use a fixed partition count rather than a size-based one.
    tasks = tasks or urls.sparkSession.sparkContext.defaultParallelism
    repartitioned = (
        urls.select("url").dropna().repartitionByRange(tasks, "url").distinct()
    )
    responses = repartitioned.sortWithinPartitions("url").mapInArrow(
        fetch_partition, "url string, status_code int, body string"
    )
    return responses.select(
        "url",
        "status_code",
        is_success(F.col("status_code")).alias("is_success"),
        "body",
    )
