"""Jobs that have a SQL statement of the same result, by statement name."""

from caudal.plans import analytics, gold, ingest, landing, quality, silver
from caudal.streaming import jobs as streaming

WITH_SQL = {
    "daily_summary": landing.daily_summary,
    "landing_clean": landing.landing_clean,
    "landing_profile": landing.landing_profile,
    "summary_preview": landing.summary_preview,
    "company_daily_amounts": landing.company_daily_amounts,
    "payment_delays": landing.payment_delays,
    "identified_landing_rows": quality.identified_landing_rows,
    "landing_exact_duplicates": quality.landing_exact_duplicates,
    "status_domain_profile": quality.status_domain_profile,
    "company_key_name_conflicts": quality.company_key_name_conflicts,
    "canonical_transactions": silver.canonical_transactions,
    "transactions_mapped_codes": silver.transactions_mapped_codes,
    "unmapped_codes_report": silver.unmapped_codes_report,
    "customer_id_resolution": silver.customer_id_resolution,
    "transaction_time_utc": silver.transaction_time_utc,
    "amounts_in_mxn": silver.amounts_in_mxn,
    "latest_transaction_versions": silver.latest_transaction_versions,
    "silver_transactions": silver.silver_transactions,
    "unresolved_customer_transactions": silver.unresolved_customer_transactions,
    "silver_rule_failures": silver.silver_rule_failures,
    "gold_fact_transactions": gold.gold_fact_transactions,
    "gold_dim_product": gold.gold_dim_product,
    "daily_kpis": gold.daily_kpis,
    "customer_monthly_activity": gold.customer_monthly_activity,
    "top_customers_monthly": gold.top_customers_monthly,
    "mart_reconciliation": gold.mart_reconciliation,
    "txn_a_apply_changes": ingest.txn_a_apply_changes,
    "crm_incremental_upsert": ingest.crm_incremental_upsert,
    "customer_change_history": ingest.customer_change_history,
    "stream_hourly_txn_kpis": streaming.stream_hourly_txn_kpis,
    "graph_vertices": analytics.graph_vertices,
    "graph_edges": analytics.graph_edges,
    "shared_product_network": analytics.shared_product_network,
    "customer_360": gold.customer_360,
    "unusual_transactions": gold.unusual_transactions,
    "product_co_purchase": analytics.product_co_purchase,
    "customer_features": analytics.customer_features,
    "landing_rule_failures": quality.landing_rule_failures,
    "landing_triage": quality.landing_triage,
    "landing_quarantine": quality.landing_quarantine,
    "landing_quality_gate": quality.landing_quality_gate,
    "amount_outliers": quality.amount_outliers,
    "silver_customers": silver.silver_customers,
    "customer_generalized_attributes": gold.customer_generalized_attributes,
    "gold_dim_customer": gold.gold_dim_customer,
    "fx_rate_overlaps": silver.fx_rate_overlaps,
    "txn_a_bronze": ingest.txn_a_bronze,
    "txn_b_bronze": ingest.txn_b_bronze,
    "crm_bronze": ingest.crm_bronze,
    "publish_daily_summary": landing.publish_daily_summary,
    "crm_raw_ingest": ingest.crm_raw_ingest,
    "txn_a_incremental_extract": ingest.txn_a_incremental_extract,
    "txn_b_incremental_extract": ingest.txn_b_incremental_extract,
    "customer_secure_view": gold.customer_secure_view,
    "batch_run_metrics": quality.batch_run_metrics,
    "schema_drift_check": quality.schema_drift_check,
    "publish_gold_tables": gold.publish_gold_tables,
    "warehouse_load": gold.warehouse_load,
    "graph_hops": analytics.graph_hops,
    "customer_identity_components": analytics.customer_identity_components,
}
