"""Change-capture jobs against independent SQL at sf0.01 and on odd rows."""

from __future__ import annotations

import pytest

from compare import assert_same, duck
from quarry.plans import cdc, customers

CASES = [
    ("change_envelope_parse", cdc.change_envelope_parse, cdc.COUNTING_RECORDS_SQL, ()),
    ("cdc_quarantine", cdc.cdc_quarantine, cdc.QUARANTINE_SQL, ()),
    ("quarantine_summary", cdc.quarantine_summary, cdc.QUARANTINE_SUMMARY_SQL, ()),
    ("latest_change_per_key", cdc.latest_change_per_key, cdc.LATEST_CHANGE_PER_KEY_SQL, ()),
    ("topic_table_mapping", cdc.topic_table_mapping, cdc.TOPIC_TABLE_MAPPING_SQL, ()),
    ("active_topic_filter", cdc.active_topic_filter, cdc.ACTIVE_TOPIC_FILTER_SQL, ()),
    ("cdc_batch_audit", cdc.cdc_batch_audit, cdc.BATCH_AUDIT_SQL, ()),
    ("cdc_lag_profile", cdc.cdc_lag_profile, cdc.LAG_PROFILE_SQL, ()),
    ("hot_key_report", cdc.hot_key_report, cdc.HOT_KEYS_SQL, ()),
    ("customers_replica", cdc.customers_replica, cdc.CUSTOMERS_REPLICA_SQL, ()),
    ("products_replica", cdc.products_replica, cdc.PRODUCTS_REPLICA_SQL, ()),
    ("invoices_replica", cdc.invoices_replica, cdc.INVOICES_REPLICA_SQL, ("lines",)),
    ("accounts_replica", cdc.accounts_replica, cdc.ACCOUNTS_REPLICA_SQL, ()),
    ("stock_levels_replica", cdc.stock_levels_replica, cdc.STOCK_LEVELS_REPLICA_SQL, ()),
    ("customers_snapshot_load", cdc.customers_snapshot_load, cdc.CUSTOMERS_SNAPSHOT_SQL, ()),
    ("replica_as_of_time", cdc.replica_as_of_time, cdc.CUSTOMERS_AS_OF_SQL, ()),
    ("cdc_daily_batch_merge", cdc.cdc_daily_batch_merge, cdc.CUSTOMERS_BEFORE_MARCH_17_SQL, ()),
    ("customers_status_counts", cdc.customers_status_counts, cdc.CUSTOMER_STATUS_COUNTS_SQL, ()),
    ("invoice_totals_by_currency", cdc.invoice_totals_by_currency, cdc.INVOICE_TOTALS_SQL, ()),
    ("replica_row_counts", cdc.replica_row_counts, cdc.REPLICA_ROW_COUNTS_SQL, ()),
    ("customer_invoice_balance", customers.customer_invoice_balance, customers.CUSTOMER_INVOICE_BALANCE_SQL, ()),
    ("replica_changes_between", customers.replica_changes_between, customers.REPLICA_CHANGES_SQL, ()),
]


@pytest.mark.parametrize("name,job,sql,json_cols", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, name, job, sql, json_cols, folder):
    from conftest import DATA_DIR
    tables = f"{DATA_DIR}/{folder}"
    assert_same(job(spark, tables), duck(tables), sql, json_columns=json_cols)


def test_schema_inference_types(spark, sf001):
    rows = {(r.topic, r.column_name): r.data_type
            for r in cdc.cdc_schema_inference(spark, sf001).collect()}
    assert rows[("cdc.public.products", "price")] == "double"
    assert rows[("cdc.public.customers", "created_at")] == "bigint"
    assert rows[("cdc.public.customers", "tier")] == "string"
    assert rows[("cdc.billing.invoices", "lines")] == "string"
    assert rows[("cdc.billing.invoices", "paid")] == "boolean"
    assert rows[("cdc.billing.invoices", "invoice_no")] == "string"
    assert rows[("cdc.inventory.stock_levels", "id")] == "bigint"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_schema_drift_reports_late_column(spark, folder):
    from conftest import DATA_DIR
    rows = cdc.replica_schema_drift_report(spark, f"{DATA_DIR}/{folder}").collect()
    keys = {(r.target_table, r.column_name, r.change) for r in rows}
    assert ("crm.customers", "tier", "added") in keys
    tier = next(r for r in rows if r.column_name == "tier")
    assert str(tier.day) == "2026-03-13" and tier.old_type is None and tier.new_type == "string"
