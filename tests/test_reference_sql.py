"""Every job with a reference statement returns exactly the statement's rows."""

from __future__ import annotations

import pytest

from veeduria import queries as q
from veeduria.plans import reference_sql as ref

from compare import assert_same

CASES = {
    "dedup_processes": (q.dedup_processes, ref.DEDUP_PROCESSES),
    "repeat_awards": (q.repeat_awards, ref.REPEAT_AWARDS_SUMMARY),
    "costly_offers": (q.costly_offers, ref.COSTLY_OFFERS_SUMMARY),
    "inactive_suppliers": (q.inactive_suppliers, ref.INACTIVE_SUPPLIERS_SUMMARY),
    "pep_suppliers": (q.pep_suppliers, ref.PEP_SUPPLIERS_SUMMARY),
    "sensitive_posts": (q.sensitive_posts, ref.SENSITIVE_POSTS_SUMMARY),
    "cancelled_contractors": (q.cancelled_contractors, ref.CANCELLED_CONTRACTORS_SUMMARY),
    "short_deliveries": (q.short_deliveries, ref.SHORT_DELIVERIES_SUMMARY),
    "fined_suppliers": (q.fined_suppliers, ref.FINED_SUPPLIERS_SUMMARY),
    "unfinished_works": (q.unfinished_works, ref.UNFINISHED_WORKS_SUMMARY),
    "fiscal_liability": (q.fiscal_liability, ref.FISCAL_LIABILITY_SUMMARY),
    "indicator_report": (q.indicator_report, ref.INDICATOR_REPORT),
    "repeat_award_groups": (q.repeat_award_groups, ref.REPEAT_AWARD_GROUPS),
    "costly_offer_evidence": (q.costly_offer_evidence, ref.COSTLY_OFFER_EVIDENCE),
    "short_delivery_contracts": (q.short_delivery_contracts, ref.SHORT_DELIVERY_CONTRACTS),
    "watchlist_matches": (q.watchlist_matches, ref.WATCHLIST_MATCHES),
    "alert_feed": (q.alert_feed, ref.ALERT_FEED),
    "alert_repeat_awards": (q.alert_repeat_awards, ref.ALERT_REPEAT_AWARDS),
    "alert_inactive_supplier": (q.alert_inactive_supplier, ref.ALERT_INACTIVE_SUPPLIER),
    "alert_pep": (q.alert_pep, ref.ALERT_PEP),
    "alert_sensitive_post": (q.alert_sensitive_post, ref.ALERT_SENSITIVE_POST),
    "alert_cancelled_contractor": (q.alert_cancelled_contractor, ref.ALERT_CANCELLED_CONTRACTOR),
    "alert_fined": (q.alert_fined, ref.ALERT_FINED),
    "alert_unfinished_works": (q.alert_unfinished_works, ref.ALERT_UNFINISHED_WORKS),
    "alert_fiscal_liability": (q.alert_fiscal_liability, ref.ALERT_FISCAL_LIABILITY),
    "alert_daily_summary": (q.alert_daily_summary, ref.ALERT_DAILY_SUMMARY),
    "cheapest_offer_per_portfolio": (q.cheapest_offer_per_portfolio, ref.CHEAPEST_OFFER_PER_PORTFOLIO),
    "portfolio_bid_summary": (q.portfolio_bid_summary, ref.PORTFOLIO_BID_SUMMARY),
    "top_bidders": (q.top_bidders, ref.TOP_BIDDERS),
    "approx_distinct_bidders_per_buyer": (q.approx_distinct_bidders_per_buyer, ref.APPROX_DISTINCT_BIDDERS_PER_BUYER),
    "buyer_supplier_concentration": (q.buyer_supplier_concentration, ref.BUYER_SUPPLIER_CONCENTRATION),
    "supplier_risk_profile": (q.supplier_risk_profile, ref.SUPPLIER_RISK_PROFILE),
    "delivery_shortfall_by_supplier": (q.delivery_shortfall_by_supplier, ref.DELIVERY_SHORTFALL_BY_SUPPLIER),
    "co_bidding_groups": (q.co_bidding_groups, ref.CO_BIDDING_GROUPS),
    "award_amount_quantiles": (q.award_amount_quantiles, ref.AWARD_AMOUNT_QUANTILES),
    "misspelt_sanction_matches": (q.misspelt_sanction_matches, ref.MISSPELT_SANCTION_MATCHES),
    "awards_while_listed": (q.awards_while_listed, ref.AWARDS_WHILE_LISTED),
    "split_awards": (q.split_awards, ref.SPLIT_AWARDS),
    "bid_rotation_patterns": (q.bid_rotation_patterns, ref.BID_ROTATION_PATTERNS),
    "buyer_red_flags": (q.buyer_red_flags, ref.BUYER_RED_FLAGS),
    "programme_purchase_screening": (q.programme_purchase_screening, ref.PROGRAMME_PURCHASE_SCREENING),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_reference(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    job, sql = CASES[name]
    assert_same(job(spark, root), root, ref.statement(sql, q.today()))


JOBS = {
    "weekly_indicator_run": (q.weekly_indicator_run, ref.INDICATOR_REPORT),
    "rescreen_day": (q.rescreen_day, ref.NEWEST_DAY_ALERTS),
    "event_day_rewrite": (q.event_day_rewrite, ref.NEWEST_DAY_EVENTS),
    "stream_ingest": (q.stream_ingest, ref.RAW_EVENTS),
    "stream_dedup_events": (q.stream_dedup_events, ref.FIRST_EVENT_PER_CONTRACT),
    "stream_alerts": (q.stream_alerts, ref.ALERT_FEED),
    "alerts_with_fresh_registries": (q.alerts_with_fresh_registries, ref.ALERT_FEED),
    "stream_window_totals": (q.stream_window_totals, ref.WINDOW_TOTALS),
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference(spark, small_dir, name):
    job, sql = JOBS[name]
    assert_same(job(spark, small_dir), small_dir, ref.statement(sql, q.today()))
