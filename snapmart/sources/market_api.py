"""The paged "markets" endpoint as a Spark data source.

Each (quote currency, page) is one input partition, so pages are fetched in
parallel by executors and the number of partitions bounds the request rate.
The source emits one row per page: the request parameters, the HTTP status
and the response body as text; ``payload_records`` (or the bronze landing)
turns bodies into records. Fetching is injectable: ``fetch`` is a function
``(currency, page, per_page) -> (status, body)``; the default uses HTTPS via
the standard library against ``base_url``.

Register once per session::

    spark.dataSource.register(MarketPagesSource)
    pages = (spark.read.format("market_pages")
             .option("currencies", "usd,eur").option("pages", "4").load())

Evaluate the source once (write or checkpoint the pages) before deriving
several outputs from it: every action on a lazy plan would fetch again.
"""

from __future__ import annotations

import json
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

PAGE_SCHEMA = StructType(
    [
        StructField("vs_currency", StringType()),
        StructField("page", IntegerType()),
        StructField("per_page", IntegerType()),
        StructField("http_status", IntegerType()),
        StructField("body", StringType()),
    ]
)

Fetch = Callable[[str, int, int], tuple[int, str]]


def https_fetch(base_url: str, order: str = "market_cap_desc", windows: str = "24h,7d,30d", timeout: float = 30.0) -> Fetch:
    """A fetch function calling ``<base_url>/coins/markets`` over HTTPS."""

    def fetch(currency: str, page: int, per_page: int) -> tuple[int, str]:
        query = urllib.parse.urlencode(
            {"vs_currency": currency, "order": order, "per_page": per_page, "page": page,
             "price_change_percentage": windows}
        )
        with urllib.request.urlopen(f"{base_url.rstrip('/')}/coins/markets?{query}", timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8")

    return fetch


class PagePartition(InputPartition):
    def __init__(self, currency: str, page: int):
        super().__init__((currency, page))
        self.currency = currency
        self.page = page


class MarketPagesReader(DataSourceReader):
    def __init__(self, options: dict, fetch: Fetch | None):
        self.currencies = [c.strip() for c in options.get("currencies", "usd").split(",") if c.strip()]
        self.pages = int(options.get("pages", "1"))
        self.per_page = int(options.get("per_page", "100"))
        if not 1 <= self.per_page <= 250:
            raise ValueError("per_page must be between 1 and 250")
        self.fetch = fetch or https_fetch(options.get("base_url", ""), timeout=float(options.get("timeout", "30")))

    def partitions(self) -> list[InputPartition]:
        return [PagePartition(c, p) for c in self.currencies for p in range(1, self.pages + 1)]

    def read(self, partition: PagePartition) -> Iterator[tuple]:
        status, body = self.fetch(partition.currency, partition.page, self.per_page)
        yield (partition.currency, partition.page, self.per_page, int(status), body)


class MarketPagesSource(DataSource):
    """Data source ``market_pages``: one row per (currency, page) call of the markets endpoint."""

    fetch: Fetch | None = None

    @classmethod
    def name(cls) -> str:
        return "market_pages"

    def schema(self) -> StructType:
        return PAGE_SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return MarketPagesReader(self.options, type(self).fetch)


def source_with_fetch(fetch: Fetch) -> type[MarketPagesSource]:
    """A ``market_pages`` source class bound to a fetch function (saved pages, a mock, a proxy)."""
    return type("BoundMarketPagesSource", (MarketPagesSource,), {"fetch": staticmethod(fetch)})


def saved_pages_fetch(pages: dict[tuple[str, int], str]) -> Fetch:
    """A fetch function answering from saved bodies keyed by (currency, page); others give 404."""

    def fetch(currency: str, page: int, per_page: int) -> tuple[int, str]:
        body = pages.get((currency, page))
        return (200, body) if body is not None else (404, json.dumps({"error": "not found"}))

    return fetch
