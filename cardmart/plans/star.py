"""A gold star as five tables, wherever they are stored."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

FACTS, DATES = "Fact_Transactions", "Dim_Date"
#: Surrogate key that facts hold -> the dimension that explains it.
DIMENSION_OF = {"CustomerKey": "Dim_Customer", "CardKey": "Dim_Card", "MerchantKey": "Dim_Merchant", "DateKey": DATES}
#: Type 2 dimension -> the natural key of its members.
MEMBER_OF = {"Dim_Customer": "CustomerID", "Dim_Card": "CardID", "Dim_Merchant": "MerchantID"}
KEY_OF = {dimension: key for key, dimension in DIMENSION_OF.items()}


@dataclass(frozen=True)
class Star:
    """The tables of a star by their gold names, and what each is called where it is stored."""

    tables: dict[str, DataFrame]
    stored_names: dict[str, str]

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    @property
    def facts(self) -> DataFrame:
        return self.tables[FACTS]


def read_star(spark: SparkSession, folder: str) -> Star:
    """The star that a folder holds as Parquet tables ``stored_dim_*`` and ``stored_fact_transactions``."""
    names = {table: f"stored_{table.lower()}" for table in (*KEY_OF, FACTS)}
    return Star({table: spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet") for table, name in names.items()}, names)
