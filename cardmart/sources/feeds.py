"""The raw feeds of the card-payment source system and how to read them.

Each feed is one table: Parquet (``<dir>/<name>.parquet``) or a headered CSV
export (``<dir>/<name>.csv`` or a folder of CSV parts). CSV is read with every
column as a string, exactly as delivered, without schema inference.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cardmart.sources.tables import path_exists

# Raw feed tables and their natural key.
CUSTOMER_FEED = "cardholders"
CARD_FEED = "cards"
MERCHANT_FEED = "merchants"
PAYMENT_FEED = "card_payments"
DISPUTE_FEED = "disputes"
SOURCE_CONFIG = "source_config"

FEED_KEYS = {
    CUSTOMER_FEED: "CustomerID",
    CARD_FEED: "CardID",
    MERCHANT_FEED: "MerchantID",
    PAYMENT_FEED: "TransactionID",
}

# Columns of each feed in delivery order; every one is text.
CUSTOMER_COLUMNS = ["CustomerID", "FullName", "Gender", "City", "Country", "Email", "DateOfBirth", "LoadDate"]
CARD_COLUMNS = ["CardID", "CustomerID", "CardType", "CardStatus", "CreditLimit", "ExpiryDate", "LoadDate"]
MERCHANT_COLUMNS = ["MerchantID", "MerchantName", "MerchantCategory", "City", "Country", "RiskLevel", "LoadDate"]
PAYMENT_COLUMNS = [
    "TransactionID", "CustomerID", "CardID", "MerchantID", "Amount", "FraudScore", "Currency",
    "Channel", "TransactionDate", "TransactionType", "SourceFileName", "LoadDate",
]

FEED_COLUMNS = {
    CUSTOMER_FEED: CUSTOMER_COLUMNS,
    CARD_FEED: CARD_COLUMNS,
    MERCHANT_FEED: MERCHANT_COLUMNS,
    PAYMENT_FEED: PAYMENT_COLUMNS,
}

# Bronze table each feed lands in.
BRONZE_TABLES = {
    CUSTOMER_FEED: "bronze.customers",
    CARD_FEED: "bronze.cards",
    MERCHANT_FEED: "bronze.merchants",
    PAYMENT_FEED: "bronze.transactions",
}


def feed_path(spark: SparkSession, feed_dir: str, name: str, fmt: str = "parquet") -> str:
    plain = os.path.join(feed_dir, name)
    if fmt == "parquet":
        return plain + ".parquet"
    if fmt == "csv" and path_exists(spark, plain + ".csv"):
        return plain + ".csv"
    return plain


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headered CSV, every column a nullable string; empty fields read as null, quoted empty ones as empty text."""
    # Any null marker but the empty one keeps the two apart.
    return spark.read.options(header=True, inferSchema=False, escape='"', nullValue="\\N").csv(path)


def read_feed(spark: SparkSession, feed_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One feed table from a landing folder."""
    path = feed_path(spark, feed_dir, name, fmt)
    if fmt == "csv":
        return read_csv(spark, path)
    return spark.read.format(fmt).load(path)


class Feeds:
    """Lazy access to the feed tables of one landing folder."""

    def __init__(self, spark: SparkSession, feed_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.feed_dir = feed_dir
        self.fmt = fmt

    def table(self, name: str) -> DataFrame:
        return read_feed(self.spark, self.feed_dir, name, self.fmt)

    @property
    def customers(self) -> DataFrame:
        return self.table(CUSTOMER_FEED)

    @property
    def cards(self) -> DataFrame:
        return self.table(CARD_FEED)

    @property
    def merchants(self) -> DataFrame:
        return self.table(MERCHANT_FEED)

    @property
    def payments(self) -> DataFrame:
        return self.table(PAYMENT_FEED)

    @property
    def disputes(self) -> DataFrame:
        return self.table(DISPUTE_FEED)

    @property
    def source_config(self) -> DataFrame:
        return self.table(SOURCE_CONFIG)
