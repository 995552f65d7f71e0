"""Check the physical plan properties that read queries need to scale to large tables."""

import re

import pytest

from quotelake import plans

READ_PLANS = [
    "latest_prices",
    "latest_prices_watchlist",
    "bars_window",
    "bars_weekly",
    "reconcile_vendor_closes",
    "latest_symbol_snapshot",
    "signals_latest",
    "signal_metrics",
    "signals_with_prices",
    "signal_return_fit",
    "tenant_freshness_breaches",
    "tenant_visible_rows",
    "job_runs_summary",
    "job_run_metrics",
    "backpressure_episodes",
    "sink_write_summary",
    "counter_rates",
    "histogram_latency_quantiles",
]


@pytest.fixture(scope="module")
def physical_plan(spark, data_root):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")

    def explain(name):
        df = plans.get_plans_by_name()[name](session, str(data_root / "sf0.001"))
        return re.sub(r"#\d+L?", "", df._jdf.queryExecution().executedPlan().toString())

    return explain


@pytest.mark.parametrize("name", READ_PLANS)
def test_reads_avoid_single_partition_cartesian_broadcast_and_python_udfs(
    physical_plan, name
):
    assert not re.search(
        "SinglePartition|Cartesian|Broadcast|EvalPython", physical_plan(name)
    )


@pytest.mark.parametrize(
    ("name", "condition"),
    [
        ("bars_window", "EqualTo(symbol,ZYQX)"),
        ("latest_prices_watchlist", "EqualTo(tenant_id,"),
        ("signals_active", "GreaterThanOrEqual(ts,"),
        ("counter_rates", "In(metric,"),
    ],
)
def test_filters_are_pushed_down_to_scan(physical_plan, name, condition):
    assert condition in physical_plan(name)


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("latest_prices", "volume"),
        ("signal_metrics", "metadata"),
        ("job_runs_stuck", "config"),
    ],
)
def test_unused_columns_are_pruned(physical_plan, name, column):
    assert all(
        column not in schema
        for schema in re.findall("ReadSchema: .*", physical_plan(name))
    )


@pytest.mark.parametrize(
    "name", ["signals_latest", "signals_history", "job_runs_recent"]
)
def test_window_group_limit_is_applied_before_shuffle(physical_plan, name):
    assert re.search(r"WindowGroupLimit .* Partial", physical_plan(name))


@pytest.mark.parametrize("name", ["service_health"])
def test_json_lines_are_parsed_once(physical_plan, name):
    assert physical_plan(name).count("from_json") == 1


def test_price_join_scans_signals_once(physical_plan):
    assert physical_plan("signals_with_prices").count("signal_feed.parquet") == 1


def test_config_is_hashed_after_run_events_are_aggregated(physical_plan):
    plan = physical_plan("config_fingerprints")
    assert plan.index("ArrowEvalPython") < plan.index("min_by(config")
