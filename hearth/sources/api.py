"""Paged web APIs: turning raw page bodies into typed records, and fetching pages.

A page body is JSON ``{"items": [...], "next": <truthy|falsy>}``. ``page_records`` is a
pure DataFrame transform over landed pages (one row per page); ``PagedApiDataSource`` is a
Spark Python data source whose partitions fetch pages on executors.
"""

from __future__ import annotations

import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from hearth.functions.parse import (
    json_bool,
    json_double,
    json_whole_number,
    strict_date,
    utc_wall_time,
)

# Field kinds of API records and the Spark type each converts to.
FIELD_TYPES = {
    "long": "bigint",
    "int": "int",
    "double": "double",
    "bool": "boolean",
    "date": "date",
    "timestamp": "timestamp_ntz",
    "string": "string",
}


def _convert(raw: Column, kind: str) -> Column:
    if kind == "long":
        return json_whole_number(raw, "bigint")
    if kind == "int":
        return json_whole_number(raw, "int")
    if kind == "double":
        return json_double(raw)
    if kind == "bool":
        return json_bool(raw)
    if kind == "date":
        return strict_date(raw)
    if kind == "timestamp":
        return utc_wall_time(raw)
    return raw


def page_records(
    pages: DataFrame,
    fields: Sequence[tuple[str, str]],
    body: str = "body",
    keep: Sequence[str] = ("page",),
) -> DataFrame:
    """One row per record occurrence: ``keep`` columns of the page, the 1-based ``position``
    within ``items`` and the typed fields.

    Every field is first read as its raw JSON text, then converted: whole numbers (``3.0``
    counts as 3), ISO dates, UTC times; a value that does not fit gives NULL and an absent
    field is NULL. A body whose ``items`` is NULL or missing, or which is not valid JSON,
    gives no rows.
    """
    item = StructType([StructField(name, StringType(), True) for name, _ in fields])
    envelope = f"struct<items:array<{item.simpleString()}>>"
    exploded = pages.select(
        *keep,
        F.posexplode(F.from_json(F.col(body), envelope).getField("items")).alias(
            "__pos", "__item"
        ),
    )
    return exploded.select(
        *keep,
        (F.col("__pos") + 1).cast("int").alias("position"),
        *[_convert(F.col("__item").getField(n), kind).alias(n) for n, kind in fields],
    )


# --------------------------------------------------------------------------- fetching

Transport = Callable[[str, int, int], str]
"""(endpoint, page, page_size) -> response body text; raises ``RetryableError`` for
timeouts, connection errors, 429 and 5xx, and anything else for a permanent failure."""


class RetryableError(Exception):
    """A page request that may succeed when repeated."""


class HttpTransport:
    """Plain HTTPS GET ``{base_url}/{endpoint}?page=N&page_size=M`` with a bearer token."""

    def __init__(self, base_url: str, token: str | None = None, timeout: float = 30.0):
        self.base_url = base_url.rstrip("/")
        self.token = token
        self.timeout = timeout

    def __call__(self, endpoint: str, page: int, page_size: int) -> str:
        url = f"{self.base_url}/{endpoint}?page={page}&page_size={page_size}"
        request = urllib.request.Request(url)
        if self.token:
            request.add_header("Authorization", f"Bearer {self.token}")
        try:
            with urllib.request.urlopen(request, timeout=self.timeout) as response:
                return response.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            if err.code == 429 or err.code >= 500:
                raise RetryableError(str(err)) from err
            raise
        except (urllib.error.URLError, TimeoutError, ConnectionError) as err:
            raise RetryableError(str(err)) from err


def fetch_with_retry(
    transport: Transport,
    endpoint: str,
    page: int,
    page_size: int,
    attempts: int = 3,
    base_delay: float = 1.0,
) -> str:
    """Request one page, retrying retryable failures and unreadable bodies with a doubling
    delay that starts afresh for every page; the last failure is raised."""
    delay = base_delay
    for attempt in range(1, attempts + 1):
        try:
            body = transport(endpoint, page, page_size)
            _page_flags(body)
            return body
        except RetryableError:
            if attempt == attempts:
                raise
            time.sleep(delay)
            delay *= 2
    raise AssertionError("unreachable")


def _page_flags(body: str) -> tuple[bool, bool]:
    """(has records, has a next page) of a response body. A body that isn't a JSON object was
    cut short or replaced on the way, and says nothing about the pages after it."""
    try:
        doc = json.loads(body)
        return bool(doc.get("items")), bool(doc.get("next"))
    except (TypeError, ValueError, AttributeError) as err:
        raise RetryableError(f"unreadable page body: {str(body)[:80]!r}") from err


try:
    from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

    class _Stride(InputPartition):
        def __init__(self, index: int, stride: int):
            super().__init__(index)
            self.index = index
            self.stride = stride

    class _PagedReader(DataSourceReader):
        def __init__(self, options: dict, transport: Transport):
            self.endpoint = options["endpoint"]
            self.partitions_n = int(options.get("numPartitions", 4))
            self.page_size = int(options.get("pageSize", 1000))
            self.attempts = int(options.get("attempts", 3))
            self.base_delay = float(options.get("baseDelay", 1.0))
            self.transport = transport

        def partitions(self):
            return [_Stride(i, self.partitions_n) for i in range(self.partitions_n)]

        def read(self, partition) -> Iterator[tuple]:
            # Partition i of N reads pages i+1, i+1+N, ... and stops at the first page whose
            # ``next`` is falsy (pages past the end must answer with a falsy ``next``), so
            # every page is read exactly once. An error page with a truthy ``next`` is kept
            # (it yields no records) and paging continues; an empty final page is dropped.
            page = partition.index + 1
            while True:
                body = fetch_with_retry(
                    self.transport, self.endpoint, page, self.page_size,
                    self.attempts, self.base_delay,
                )
                has_items, has_next = _page_flags(body)
                if not has_next:
                    if has_items:
                        yield (self.endpoint, page, body)
                    return
                yield (self.endpoint, page, body)
                page += partition.stride

    class PagedApiDataSource(DataSource):
        """``spark.read.format("paged_api")`` with options ``endpoint``, ``numPartitions``,
        ``pageSize``, ``attempts`` and ``baseDelay``. The transport is fixed at
        registration (``register_paged_api``); it must be picklable."""

        transport: Transport | None = None

        @classmethod
        def name(cls) -> str:
            return "paged_api"

        def schema(self) -> str:
            return "endpoint string, page bigint, body string"

        def reader(self, schema) -> DataSourceReader:
            return _PagedReader(self.options, type(self).transport)

    def register_paged_api(spark, transport: Transport, name: str = "paged_api") -> str:
        """Register a paged-API source bound to ``transport``; returns the format name."""
        source = type(
            f"PagedApi_{name}",
            (PagedApiDataSource,),
            {"transport": transport, "name": classmethod(lambda cls: name)},
        )
        spark.dataSource.register(source)
        return name

except ImportError:  # older Spark without Python data sources
    register_paged_api = None
