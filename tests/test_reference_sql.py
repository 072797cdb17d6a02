"""Each query that has a DuckDB statement returns the same rows as that statement."""

import pytest

from cardmart.plans import analytics as A
from cardmart.plans import audit as Q
from cardmart.plans import bronze as B
from cardmart.plans import gold as G
from cardmart.plans import history as H
from cardmart.plans import marts as M
from cardmart.plans import profiling as P
from cardmart.plans import silver as S
from cardmart.plans import training as T

from compare import assert_same_rows, duck, duck_rows

CASES = [
    ("fraud_summary", M.fraud_summary, M.FRAUD_SUMMARY_SQL),
    ("executive_kpis", M.executive_kpis, M.EXECUTIVE_KPIS_SQL),
    ("revenue_trend", M.revenue_trend, M.REVENUE_TREND_SQL),
    ("customer_segments", M.customer_segments, M.CUSTOMER_SEGMENTS_SQL),
    ("fraud_patterns", M.fraud_patterns, M.FRAUD_PATTERNS_SQL),
    ("merchant_performance", M.merchant_performance, M.MERCHANT_PERFORMANCE_SQL),
    ("spend_breakdown", M.spend_breakdown, M.SPEND_BREAKDOWN_SQL),
    ("weekend_trends", M.weekend_trends, M.WEEKEND_TRENDS_SQL),
    ("risk_gauge", M.risk_gauge, M.RISK_GAUGE_SQL),
    ("top_customers", M.top_customers, M.TOP_CUSTOMERS_SQL),
    ("high_risk_transactions", M.high_risk_transactions, M.HIGH_RISK_TRANSACTIONS_SQL),
    ("merchant_rank_in_category", M.merchant_rank_in_category, M.MERCHANT_RANK_IN_CATEGORY_SQL),
    ("fraud_rollup_cube", M.fraud_rollup_cube, M.FRAUD_ROLLUP_CUBE_SQL),
    ("card_utilisation_monthly", A.card_utilisation_monthly, A.CARD_UTILISATION_MONTHLY_SQL),
    ("customer_activity_cohorts", A.customer_activity_cohorts, A.CUSTOMER_ACTIVITY_COHORTS_SQL),
    ("dispute_outcomes_latest", A.dispute_outcomes_latest, A.DISPUTE_OUTCOMES_LATEST_SQL),
    ("fraud_rule_vs_disputes", A.fraud_rule_vs_disputes, A.FRAUD_RULE_VS_DISPUTES_SQL),
    ("orphan_transactions", A.orphan_transactions, A.ORPHAN_TRANSACTIONS_SQL),
    ("card_owner_mismatch", A.card_owner_mismatch, A.CARD_OWNER_MISMATCH_SQL),
    ("expired_card_usage", A.expired_card_usage, A.EXPIRED_CARD_USAGE_SQL),
    ("card_velocity_flags", A.card_velocity_flags, A.CARD_VELOCITY_FLAGS_SQL),
    ("rolling_fraud_rate", A.rolling_fraud_rate, A.ROLLING_FRAUD_RATE_SQL),
    ("late_arrival_profile", A.late_arrival_profile, A.LATE_ARRIVAL_PROFILE_SQL),
    ("new_transactions_only", A.new_transactions_only, A.NEW_TRANSACTIONS_ONLY_SQL),
    ("late_transaction_catchup", A.late_transaction_catchup, A.LATE_TRANSACTION_CATCHUP_SQL),
    ("merchant_monthly_fraud_drift", A.merchant_monthly_fraud_drift, A.MERCHANT_MONTHLY_FRAUD_DRIFT_SQL),
    ("dispute_resolution_times", A.dispute_resolution_times, A.DISPUTE_RESOLUTION_TIMES_SQL),
    ("fraud_training_table", T.fraud_training_table, T.FRAUD_TRAINING_SQL),
    ("repeated_key_report", P.repeated_key_report, P.REPEATED_KEY_REPORT_SQL),
    ("reject_null_keys", P.reject_null_keys, P.REJECT_NULL_KEYS_SQL),
    ("dedup_by_latest_extract", P.dedup_by_latest_extract, P.DEDUP_BY_LATEST_EXTRACT_SQL),
    ("normalize_text_fields", P.normalize_text_fields, P.NORMALIZE_TEXT_FIELDS_SQL),
    ("parse_money_values", P.parse_money_values, P.PARSE_MONEY_VALUES_SQL),
    ("parse_fraud_scores", P.parse_fraud_scores, P.PARSE_FRAUD_SCORES_SQL),
    ("parse_feed_dates", P.parse_feed_dates, P.PARSE_FEED_DATES_SQL),
    ("conflicting_duplicate_transactions", P.conflicting_duplicate_transactions, P.CONFLICTING_DUPLICATE_TRANSACTIONS_SQL),
    ("cleansing_reject_report", P.cleansing_reject_report, P.CLEANSING_REJECT_REPORT_SQL),
    ("check_not_null_keys", Q.check_not_null_keys, Q.CHECK_NOT_NULL_KEYS_SQL),
    ("check_value_rules", Q.check_value_rules, Q.CHECK_VALUE_RULES_SQL),
    ("stale_fact_corrections", H.stale_fact_corrections, H.STALE_FACT_CORRECTIONS_SQL),
    ("bronze_ingest", B.bronze_ingest, B.BRONZE_INGEST_SQL),
    ("silver_refresh", B.silver_refresh, B.SILVER_REFRESH_SQL),
    ("batch_end_to_end", B.batch_end_to_end, B.BATCH_END_TO_END_SQL),
    ("gold_load", G.gold_load, B.GOLD_LOAD_SQL),
    ("load_row_metrics", G.load_row_metrics, B.LOAD_ROW_METRICS_SQL),
    ("dim_date_load", G.dim_date_load, "SELECT * FROM silver_dates"),
]


@pytest.mark.parametrize("which", ["sf01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, request, which, name, job, sql):
    feed_dir = request.getfixturevalue(which)
    if name in ("reject_null_keys", "late_transaction_catchup", "bronze_ingest", "silver_refresh",
                "batch_end_to_end", "gold_load", "load_row_metrics", "dim_date_load"):
        got = job(spark, feed_dir, warehouse=request.getfixturevalue("warehouse"))
    else:
        got = job(spark, feed_dir)
    expected = duck_rows(duck(feed_dir), S.with_silver_sql(sql), got.columns)
    assert_same_rows(got, expected)
