"""Streaming job that maintains the latest acquisition price for each NDC."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from pyspark.sql.streaming import StreamingQuery

from pharmalake.pricing.acquisition import released_prices
from pharmalake.sources.landed import nadac
from pharmalake.storage.merged import MergedTable
from pharmalake.storage.warehouse import Warehouse
from pharmalake.streaming.inbox import Inbox

PRICE_COLUMNS = (
    "ndc_description",
    "nadac_per_unit",
    "pricing_unit",
    "effective_date",
    "as_of_date",
)


def _keep_latest_prices(prices: DataFrame) -> DataFrame:
    latest = F.max(
        struct(
            "as_of_date",
            "effective_date",
            "nadac_per_unit",
            "ndc_description",
            "pricing_unit",
        )
    )
    return prices.groupBy("ndc").agg(
        *(latest[name].alias(name) for name in PRICE_COLUMNS),
        F.min("first_as_of_date").alias("first_as_of_date")
    )


LATEST_PRICES = MergedTable("current/newest_prices", _keep_latest_prices)


def follow_price_releases(warehouse: Warehouse, inbox: Inbox) -> StreamingQuery:
    """Upsert prices into `LATEST_PRICES`. Late rows can backdate `first_as_of_date` but never replace a newer price."""
    price_stream = released_prices(inbox.read(warehouse.spark, nadac.schema))
    prices = price_stream.selectExpr(
        "ndc", *PRICE_COLUMNS, "as_of_date AS first_as_of_date"
    )
    return inbox.start(
        prices, warehouse, LATEST_PRICES.table, partial(LATEST_PRICES.upsert, warehouse)
    )
