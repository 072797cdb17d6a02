"""The data-quality audit over bronze, silver and gold, and layer row counts.

Bronze is the feeds as delivered, silver the cleansed tables at ``as_of``, and
gold the star schema that replaying every daily export produces. The audit
reports 27 checks; a FAIL is a finding in the report, never an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmart import DEFAULT_AS_OF
from cardmart.functions import rules as R
from cardmart.functions.parsing import as_date_col
from cardmart.operators import quality as Q
from cardmart.plans import gold as G
from cardmart.plans.history import replayed_loads
from cardmart.plans.loaded import LoadedWarehouse, Source, dimensions_of, feeds_of, silver_of
from cardmart.plans.silver import Silver
from cardmart.plans.star import Star
from cardmart.sources.feeds import BRONZE_TABLES, FEED_KEYS, Feeds
from cardmart.sources.tables import Warehouse, ensure_checkpoint_dir, fresh_run_root

REPORT_TABLE = "gold.quality_report"


def star_of(spark: SparkSession, source: Source) -> Star | ReplayedStar:
    """The gold tables to check: those stored, or those that replaying a folder's exports gives."""
    return source.star if isinstance(source, LoadedWarehouse) else ReplayedStar(spark, Feeds(spark, source))


class ReplayedStar:
    """The gold tables a day-by-day replay of the exports leaves behind, computed without storing them.

    Of the facts only the keys are kept, which is all that the checks and counts read.
    """

    def __init__(self, spark: SparkSession, feeds: Feeds):
        self.dims = G.replay_dimensions(spark, feeds)
        members = [spec.natural_key for spec in G.DIMENSIONS.values()]
        loads = replayed_loads(feeds).select("TransactionID", "LoadedOn", R.date_key("TransactionDate").alias("DateKey"), *members)
        facts = G.bind_dimension_keys(loads, self.dims, "LoadedOn").drop(*members)
        # Several checks and counts read the facts: materialise them once.
        ensure_checkpoint_dir(spark, spark.conf.get("spark.sql.warehouse.dir"))
        self.facts = facts.checkpoint(eager=True)

    @property
    def dates(self) -> DataFrame:
        return self.facts.select("DateKey").distinct()

    def __getitem__(self, name: str) -> DataFrame:
        if name == "Dim_Date":
            return self.dates
        if name == "Fact_Transactions":
            return self.facts
        return self.dims[name]


# -- the check groups --------------------------------------------------------------------

def null_key_checks(feeds: Feeds, silver: Silver) -> DataFrame:
    parts = [
        Q.run_checks(feeds.table(feed), BRONZE_TABLES[feed], [Q.not_null(key)]) for feed, key in FEED_KEYS.items()
    ]
    parts += [
        Q.run_checks(silver.customers, "silver.customers", [Q.not_null("CustomerID")]),
        Q.run_checks(silver.cards, "silver.cards", [Q.not_null("CardID")]),
        Q.run_checks(silver.transactions, "silver.transactions", [Q.not_null("TransactionID")]),
    ]
    return _union(parts)


def unique_key_checks(silver: Silver, facts: DataFrame) -> DataFrame:
    return _union(
        [
            Q.run_checks(silver.customers, "silver.customers", [Q.unique("CustomerID")]),
            Q.run_checks(silver.cards, "silver.cards", [Q.unique("CardID")]),
            Q.run_checks(silver.merchants, "silver.merchants", [Q.unique("MerchantID")]),
            Q.run_checks(silver.transactions, "silver.transactions", [Q.unique("TransactionID")]),
            Q.run_checks(facts, "gold.Fact_Transactions", [Q.unique("TransactionID")]),
        ]
    )


def value_rule_checks(silver: Silver, as_of=DEFAULT_AS_OF) -> DataFrame:
    day = as_date_col(as_of)
    customers = Q.run_checks(
        silver.customers,
        "silver.customers",
        [
            Q.rule("value", "age_range", (F.col("Age") < 18) | (F.col("Age") > 100)),
            Q.rule("value", "valid_email", (F.col("IsValidEmail") == F.lit(False)) | F.col("Email").isNull()),
        ],
    )
    cards = Q.run_checks(
        silver.cards,
        "silver.cards",
        [Q.rule("value", "credit_limit_positive", (F.col("CreditLimit") <= 0) | F.col("CreditLimit").isNull())],
    )
    transactions = Q.run_checks(
        silver.transactions,
        "silver.transactions",
        [
            Q.rule("value", "amount_positive", (F.col("Amount") <= 0) | F.col("Amount").isNull()),
            Q.rule("value", "fraud_score_range", (F.col("FraudScore") < 0) | (F.col("FraudScore") > 1)),
            Q.rule("value", "no_future_date", F.col("TransactionDate") > day),
        ],
    )
    return _union([customers, cards, transactions])


def fact_reference_checks(facts: DataFrame) -> DataFrame:
    return Q.run_checks(facts, "gold.Fact_Transactions", _reference_checks())


def single_current_checks(dims: dict[str, DataFrame]) -> DataFrame:
    return _union(
        [Q.single_current(dims[t], G.DIMENSIONS[t].natural_key, G.gold_name(t)) for t in G.DIMENSIONS]
    )


def validity_date_checks(customers: DataFrame) -> DataFrame:
    return Q.run_checks(customers, "gold.Dim_Customer", Q.validity_checks())


def audit_report(
    spark: SparkSession,
    source: Source,
    as_of=DEFAULT_AS_OF,
) -> DataFrame:
    """All 27 checks in category order.

    A loaded warehouse is audited as it is stored. For a folder of feeds,
    silver is built at ``as_of`` and gold by replaying every export.
    """
    feeds, silver, star = feeds_of(spark, source), silver_of(spark, source, as_of), star_of(spark, source)
    dims, facts = {table: star[table] for table in G.DIMENSIONS}, star.facts
    day = as_date_col(as_of)
    # All checks of one table run as one aggregation over it.
    per_table = [(feeds.table(feed), BRONZE_TABLES[feed], [Q.not_null(key)]) for feed, key in FEED_KEYS.items()]
    per_table += [
        (silver.customers, "silver.customers", [
            Q.not_null("CustomerID"), Q.unique("CustomerID"),
            Q.rule("value", "age_range", (F.col("Age") < 18) | (F.col("Age") > 100)),
            Q.rule("value", "valid_email", (F.col("IsValidEmail") == F.lit(False)) | F.col("Email").isNull()),
        ]),
        (silver.cards, "silver.cards", [
            Q.not_null("CardID"), Q.unique("CardID"),
            Q.rule("value", "credit_limit_positive", (F.col("CreditLimit") <= 0) | F.col("CreditLimit").isNull()),
        ]),
        (silver.merchants, "silver.merchants", [Q.unique("MerchantID")]),
        (silver.transactions, "silver.transactions", [
            Q.not_null("TransactionID"), Q.unique("TransactionID"),
            Q.rule("value", "amount_positive", (F.col("Amount") <= 0) | F.col("Amount").isNull()),
            Q.rule("value", "fraud_score_range", (F.col("FraudScore") < 0) | (F.col("FraudScore") > 1)),
            Q.rule("value", "no_future_date", F.col("TransactionDate") > day),
        ]),
        (facts, "gold.Fact_Transactions", [Q.unique("TransactionID"), *_reference_checks()]),
        (dims["Dim_Customer"], "gold.Dim_Customer", Q.validity_checks()),
    ]
    parts = [Q.run_checks(df, table, checks) for df, table, checks in per_table]
    return _union(parts + [single_current_checks(dims)])


def _reference_checks() -> list[Q.Check]:
    return [
        Q.rule("reference", name, F.col(col).isNull())
        for name, col in (("customer_key", "CustomerKey"), ("card_key", "CardKey"),
                          ("merchant_key", "MerchantKey"), ("date_key", "DateKey"))
    ]


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _checks_only(report: DataFrame) -> DataFrame:
    return report.select("TableName", "CheckName", "Violations", "Status")


# -- job entry points ----------------------------------------------------------------------

def quality_audit(spark: SparkSession, source: Source, as_of=DEFAULT_AS_OF, warehouse: str | None = None) -> DataFrame:
    """Run the full audit and store it as ``gold.quality_report``; a FAIL is reported, not raised.

    Without a ``warehouse`` the report goes to a new run folder under the
    session's warehouse, so each audit keeps its own stored report.
    """
    wh = Warehouse(spark, warehouse or fresh_run_root(spark, "audit"))
    report = audit_report(spark, source, as_of)
    wh.overwrite(report, REPORT_TABLE)
    return wh.read(REPORT_TABLE)


def check_not_null_keys(spark: SparkSession, source: Source, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Null primary keys in the bronze and silver tables."""
    return _checks_only(null_key_checks(feeds_of(spark, source), silver_of(spark, source, as_of)))


def check_unique_keys(spark: SparkSession, source: Source, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Duplicate keys in the silver entity tables and the fact table."""
    facts = source.star.facts if isinstance(source, LoadedWarehouse) else replayed_loads(Feeds(spark, source))
    return _checks_only(unique_key_checks(silver_of(spark, source, as_of), facts))


def check_value_rules(spark: SparkSession, source: Source, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Silver rows breaking the value rules for age, limits, amounts, scores, dates and email."""
    return _checks_only(value_rule_checks(silver_of(spark, source, as_of), as_of))


def check_fact_references(spark: SparkSession, source: Source) -> DataFrame:
    """Facts that reference no customer, card, merchant or date dimension row."""
    return _checks_only(fact_reference_checks(star_of(spark, source).facts))


def check_single_current(spark: SparkSession, source: Source) -> DataFrame:
    """Dimension members with more than one current version."""
    return _checks_only(single_current_checks(dimensions_of(spark, source, *G.DIMENSIONS)))


def check_validity_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Customer versions whose end date contradicts their current flag."""
    return _checks_only(validity_date_checks(dimensions_of(spark, source, "Dim_Customer")["Dim_Customer"]))


def scorecard(report: DataFrame) -> DataFrame:
    """Checks run, checks passed and pass rate per check category."""
    per_cat = report.groupBy("Category").agg(
        F.count(F.lit(1)).alias("ChecksRun"), F.count_if(F.col("Status") == "PASS").alias("ChecksPassed")
    )
    return per_cat.withColumn("PassRatePct", R.rate_pct(F.col("ChecksPassed"), F.col("ChecksRun")))


def governance_scorecard(spark: SparkSession, source: Source, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The audit summarised as checks run, passed and pass rate per check category."""
    return scorecard(audit_report(spark, source, as_of))


def layer_counts(feeds: Feeds, silver: Silver, gold_tables: dict[str, DataFrame]) -> DataFrame:
    """Row counts of every bronze, silver and gold table, as one union of single-row aggregates."""
    parts = [
        feeds.table(feed).agg(F.count(F.lit(1)).alias("Rows")).select(
            F.lit("bronze").alias("Layer"), F.lit(BRONZE_TABLES[feed].split(".")[1]).alias("TableName"), "Rows"
        )
        for feed in FEED_KEYS
    ]
    for entity in ("customers", "cards", "merchants", "transactions", "dates"):
        parts.append(
            silver.table(entity).agg(F.count(F.lit(1)).alias("Rows")).select(
                F.lit("silver").alias("Layer"), F.lit(entity).alias("TableName"), "Rows"
            )
        )
    for name, df in gold_tables.items():
        parts.append(
            df.agg(F.count(F.lit(1)).alias("Rows")).select(
                F.lit("gold").alias("Layer"), F.lit(name).alias("TableName"), "Rows"
            )
        )
    return _union(parts)


def layer_row_counts(spark: SparkSession, source: Source, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rows in every bronze, silver and gold table (gold as left by replaying every daily export)."""
    star = star_of(spark, source)
    gold = {t: star[t] for t in ("Dim_Customer", "Dim_Card", "Dim_Merchant", "Dim_Date", "Fact_Transactions")}
    return layer_counts(feeds_of(spark, source), silver_of(spark, source, as_of), gold)


# -- reference SQL ---------------------------------------------------------------------
# DuckDB statements for the checks that need only the feeds and the silver relations
# (see silver.with_silver_sql), used by the tests to check the DataFrame versions.

def _with_status(body: str) -> str:
    return f"SELECT *, CASE WHEN Violations = 0 THEN 'PASS' ELSE 'FAIL' END AS Status FROM ({body})"


CHECK_NOT_NULL_KEYS_SQL = _with_status(
    "\nUNION ALL\n".join(
        f"SELECT '{table}' AS TableName, 'not_null_{key}' AS CheckName, count_if({key} IS NULL) AS Violations FROM {source}"
        for table, key, source in [
            ("bronze.customers", "CustomerID", "cardholders"),
            ("bronze.cards", "CardID", "cards"),
            ("bronze.merchants", "MerchantID", "merchants"),
            ("bronze.transactions", "TransactionID", "card_payments"),
            ("silver.customers", "CustomerID", "silver_customers"),
            ("silver.cards", "CardID", "silver_cards"),
            ("silver.transactions", "TransactionID", "silver_transactions"),
        ]
    )
)

CHECK_VALUE_RULES_SQL = _with_status(
    "\nUNION ALL\n".join(
        f"SELECT '{table}' AS TableName, '{name}' AS CheckName, count_if(coalesce({cond}, false)) AS Violations FROM {source}"
        for table, name, cond, source in [
            ("silver.customers", "age_range", "Age < 18 OR Age > 100", "silver_customers"),
            ("silver.customers", "valid_email", "IsValidEmail = false OR Email IS NULL", "silver_customers"),
            ("silver.cards", "credit_limit_positive", "CreditLimit <= 0 OR CreditLimit IS NULL", "silver_cards"),
            ("silver.transactions", "amount_positive", "Amount <= 0 OR Amount IS NULL", "silver_transactions"),
            ("silver.transactions", "fraud_score_range", "FraudScore < 0 OR FraudScore > 1", "silver_transactions"),
            ("silver.transactions", "no_future_date", "TransactionDate > DATE '2026-01-31'", "silver_transactions"),
        ]
    )
)
