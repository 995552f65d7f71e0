"""Test reports against hand-computed results covering ties, nulls and exact time boundaries."""

import math

from quotelake.catalog import BARS, FUNDAMENTALS, NEWS, TENANTS
from quotelake.operators import freshness, prices, runs, telemetry, tenancy
from tests.support import START, at, bar, make_tracker_call, make_df, landed, values

BASE_KEY = {"tenant_id": "t1", "vendor": "acme", "symbol": "AAA"}


def collect_report_rows(report_df):
    return values(report_df, *report_df.columns)


def test_vendor_comparison_uses_shared_bars_and_reports_earliest_max_difference(spark):
    closes_by_vendor = {"acme": [1, 5, 1, 9], "Zed": [1, 3, 3, None], "bolt": [1]}
    bars = [
        bar(vendor=vendor, ts=at(minutes=minute), close_price=close)
        for vendor, closes in closes_by_vendor.items()
        for minute, close in enumerate(closes)
    ]
    unmatched = [bar(vendor="x", tenant_id="t2"), bar(vendor="y", timeframe="5m")]
    assert collect_report_rows(
        prices.compare_vendor_closes(make_df(spark, BARS, bars + unmatched))
    ) == [
        ("t1", "AAA", "1m", "Zed", "acme", 3, 2, 2, at(minutes=1)),
        ("t1", "AAA", "1m", "Zed", "bolt", 1, 0, 0, START),
        ("t1", "AAA", "1m", "acme", "bolt", 1, 0, 0, START),
    ]


def test_snapshot_does_not_forward_fill_nulls_and_uses_inclusive_seven_day_news_window(
    spark,
):
    bars = [
        bar(timeframe="5m", close_price=5),
        bar(timeframe="1m", close_price=2),
        bar(timeframe="1d", ts=at(days=-1)),
        bar(symbol="BBB", close_price=None),
        bar(symbol="BBB", ts=at(days=-1)),
    ]
    filings = [
        {**BASE_KEY, "as_of": at(days=-99), "eps": 1, "net_income": 1},
        {**BASE_KEY, "as_of": at(days=-9), "net_income": 4},
    ]
    scores = [
        (at(microseconds=-1), -1),
        (START, 0.5),
        (START, 0.5),
        (at(days=8), -0.25),
    ]
    news = [
        {**BASE_KEY, "published_at": ts, "sentiment_score": score}
        for ts, score in scores
    ]
    news += [{**BASE_KEY, "published_at": START}, {**news[1], "vendor": "other"}]
    dfs = (
        make_df(spark, *args)
        for args in ((BARS, bars), (FUNDAMENTALS, filings), (NEWS, news))
    )
    assert collect_report_rows(
        prices.build_symbol_snapshot(*dfs, as_of=at(days=7))
    ) == [
        ("t1", "acme", "AAA", 2, START, at(days=-9), None, 4, 4, 0.25),
        ("t1", "acme", "BBB", None, START, None, None, None, 0, None),
    ]


def test_series_is_stale_only_when_age_exceeds_first_valid_tenant_ttl(spark):
    settings = ['{"price_ttl": 10, "news_ttl": "5"}', '{"price_ttl": 1}']
    config = [
        {"config_key": "data_freshness", "config_value": text} for text in settings
    ]
    tenants_df = make_df(
        spark, TENANTS, [{"id": "t1", "api_config": config}, {"id": "t2"}]
    )
    bars = [
        bar(ts=at(seconds=-10)),
        bar(ts=at(days=-1)),
        bar(ts=at(seconds=-10, microseconds=-1), symbol="OLD"),
        bar(ts=at(seconds=-300), tenant_id="t2"),
        bar(ts=at(days=-1), tenant_id="unknown"),
    ]
    news = [{**BASE_KEY, "symbol": None, "published_at": at(seconds=-901.9)}]
    tables = {BARS: make_df(spark, BARS, bars), NEWS: make_df(spark, NEWS, news)}
    assert collect_report_rows(
        freshness.find_ttl_breaches(tables, tenants_df, START)
    ) == [
        ("bars", "t1", "acme", "OLD", at(seconds=-10, microseconds=-1), 10, 10),
        ("news", "t1", "acme", None, at(seconds=-901.9), 900, 901),
    ]


def test_tenant_audit_applies_first_matching_rule_per_session_and_claimed_tenant(spark):
    own_record = {"tenant_id": "t1"}
    lines_df = (
        landed(
            spark,
            [
                own_record,
                own_record,
                {"tenant_id": "T1"},
                {"tenant_id": 1},
                {},
                "[]",
                "{",
            ],
        )
        .union(landed(spark, [own_record], "news"))
        .union(landed(spark, [own_record, {}], tenant=None))
        .union(landed(spark, [{"tenant_id": "one"}], tenant="one"))
    )
    tenants_df = make_df(spark, TENANTS, [{"id": "t1", "tenant_id": "one"}])
    assert collect_report_rows(tenancy.audit_tenant_writes(lines_df, tenants_df)) == [
        (None, None, "no_session", 1, 1),
        (None, "t1", "no_session", 1, 1),
        ("one", "one", "unknown_tenant", 1, 1),
        ("t1", None, "foreign_tenant", 2, 1),
        ("t1", "T1", "foreign_tenant", 1, 1),
        ("t1", "t1", "allowed", 3, 2),
    ]


def test_service_health_is_derived_from_components_and_later_line_breaks_ties(spark):
    reports = [
        {
            "service": "a",
            "ts": 5,
            "components": [{"state": "healthy"}, {"state": "Healthy"}],
        },
        {"service": "a", "ts": 5.0, "components": [], "state": "degraded"},
        {"service": "a", "ts": 4, "components": [{}]},
        {"service": "a", "ts": "9", "components": [{}]},
        {"service": "A", "ts": 1, "components": [None]},
        {"service": "A", "ts": 0, "components": "none"},
        {"service": 1, "ts": 1},
    ]
    assert collect_report_rows(
        telemetry.service_health(landed(spark, reports, "health"))
    ) == [
        ("A", "degraded", 5, 2, 1),
        ("a", "healthy", 2, 3, 2),
    ]


def test_run_durations_are_rounded_to_milliseconds_before_bucketing(spark):
    events = [
        make_tracker_call(1, 1, "start", event_ts=START, provider=""),
        make_tracker_call(2, 1, "complete", status="failure"),
        make_tracker_call(3, 1, "complete", event_ts=at(microseconds=1_000_499)),
        make_tracker_call(4, 2, "start", event_ts=START),
        *[make_tracker_call(5, 2, "complete", event_ts=at(microseconds=1_000_500))] * 2,
        make_tracker_call(6, 3, "start"),
        make_tracker_call(7, 4, "start", run_mode="unknown"),
    ]
    metrics_df = runs.compute_duration_metrics(
        runs.build_runs_from_events(make_df(spark, "run_events", events))
    )
    higher_bounds = (5, 10, 30, 60, 300, 600, 1800, 3600, math.inf)
    assert values(metrics_df, "provider", "status", "le", "run_count") == [
        ("unknown", "started", math.inf, 3),
        ("unknown", "success", 1, 1),
        *(("unknown", "success", bound, 2) for bound in higher_bounds),
    ]
