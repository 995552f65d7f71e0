"""Write cost tests: no extra jobs to count rows and no unnecessary shuffles of stored rows."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, lower

from quotelake.catalog import BARS, JOB_RUNS, NEWS, PROVIDER_BARS
from quotelake.jobs import feeds
from quotelake.jobs.ingest import upsert_last
from quotelake.jobs.rejects import route
from quotelake.jobs.writes import (
    WriteReport,
    append_rows,
    insert_absent,
    read_matching_rows,
)
from quotelake.operators import news
from quotelake.session import cached, write_with_metrics
from quotelake.sources.store import Store
from tests.support import at, bar, delivery, make_df, jobs_of, values


def test_batch_is_validated_and_counted_in_a_single_job(spark):
    feed_df = make_df(
        spark, "ohlcv_feed", [delivery(3), delivery(8), delivery(5, volume=None)]
    )
    validated = feeds.validate_feed(feed_df, PROVIDER_BARS)
    calls = []

    def write(valid_df, **metrics):
        calls.append(metrics)
        return WriteReport()

    with jobs_of(spark) as jobs:
        report = route(validated, write, calls.append, last=F.max("seq"))
    assert (report, calls[1:], len(jobs)) == (WriteReport(3, 1), [{"last": 8}], 1)


def test_append_counts_rows_without_extra_jobs(spark, store):
    bars_df = make_df(spark, BARS, [bar(ts=at(days=day)) for day in range(20)])
    snapshot = store.table(BARS).snapshot()
    with jobs_of(spark) as baseline_jobs:
        snapshot.write(bars_df)
    with jobs_of(spark) as append_jobs:
        assert append_rows(snapshot, bars_df) == WriteReport(inserted=20)
    assert len(append_jobs) == len(baseline_jobs)
    assert (
        append_rows(store.table(BARS).snapshot(), bars_df.filter("volume < 0"))
        == WriteReport()
    )


def test_rows_are_not_double_counted_when_lost_shuffle_output_is_recomputed(
    spark, store
):
    snapshot = store.table(BARS).snapshot()
    with cached(
        snapshot.deal(make_df(spark, BARS, [bar(symbol=s) for s in "ABC"]))
    ) as shuffled_df:
        shuffled_df.count()
        spark_env = spark._jsc.sc().env()
        for rdd_id in spark._jsc.getPersistentRDDs().keys():
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        assert write_with_metrics(shuffled_df, snapshot.write_dealt, F.count("*"))[
            1
        ] == [3]


def test_bloom_filter_drops_unmatched_keys_before_shuffle_without_broadcast(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    table = Store(session, tmp_path).table(BARS)
    insert_absent(
        table, make_df(session, BARS, [bar(symbol=f"S{i}") for i in range(5000)])
    )

    with cached(
        make_df(session, BARS, [bar(symbol=s) for s in ("S7", "S70", "NEW")])
    ) as batch_df:
        (matched_df,) = read_matching_rows(batch_df, table.snapshot())
        assert sorted(row.symbol for row in matched_df.collect()) == ["S7", "S70"]
    plan = matched_df._jdf.queryExecution().executedPlan()
    assert re.search(
        r"Exchange .*\n.*Project.*\n.*Filter .*might_contain", plan.toString()
    )

    def get_shuffle_row_counts(node):
        if node.nodeName() == "ShuffleQueryStage":
            return [int(str(node.getRuntimeStatistics().rowCount().get()))]
        if node.nodeName() == "ResultQueryStage":
            return get_shuffle_row_counts(node.plan())
        children = map(node.children().apply, range(node.children().size()))
        return [count for child in children for count in get_shuffle_row_counts(child)]

    assert get_shuffle_row_counts(plan.executedPlan()) == [2, 3]


def test_keys_match_across_integer_types(spark, store):
    table = store.table(JOB_RUNS)
    reports = [
        insert_absent(table, spark.sql(f"SELECT {v} AS run_id"))
        for v in ("1L", "1", "2Y")
    ]
    assert [report.inserted for report in reports] == [1, 0, 1]
    assert values(table.read(), "run_id") == [1, 2]


def test_news_upsert_compares_only_matching_stored_rows(spark, store, monkeypatch):
    base_row = {"published_at": at(), "tenant_id": "t1", "vendor": "acme"}
    news_df = make_df(spark, NEWS, [{**base_row, "title": f"T{i}"} for i in range(200)])
    table = store.table(NEWS)
    with_row_ids = news.with_row_ids
    compared_ids = []
    insert_absent(
        table, news_df.filter("title != 'T0'").withColumn("id", lower("title"))
    )

    def spy_with_row_ids(incoming_df, stored_df):
        compared_ids.extend(values(stored_df, "id"))
        return with_row_ids(incoming_df, stored_df)

    monkeypatch.setattr(news, "with_row_ids", spy_with_row_ids)
    batch_df = news_df.filter("title IN ('T0', 'T7')").withColumn("line_id", lit(1))
    assert upsert_last(table, batch_df, ["line_id"]) == WriteReport(
        inserted=1, updated=1
    )
    assert compared_ids == ["t7"]


def test_other_tenants_are_not_shuffled_without_broadcast_or_bloom_filter(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.optimizer.runtime.bloomFilter.enabled", "false")
    table = Store(session, tmp_path).table(BARS)
    rows = [bar(tenant_id=f"t{i % 10}", symbol=f"S{i}") for i in range(500)]
    insert_absent(table, make_df(session, BARS, rows))

    with cached(
        make_df(session, BARS, [bar(symbol=s) for s in ("S1", "S11", "S2")])
    ) as batch_df:
        (matched_df,) = read_matching_rows(batch_df, table.snapshot())
        assert sorted(row.symbol for row in matched_df.collect()) == ["S1", "S11"]
    plan = spark._jvm.PythonSQLUtils.explainString(
        matched_df._jdf.queryExecution(), "formatted"
    )
    assert re.findall(r"ShuffleQueryStage .*rowCount=(\d+)", plan) == ["50", "3"]
