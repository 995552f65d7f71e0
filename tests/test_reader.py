import pytest

from quotelake.catalog import BARS, SIGNALS
from quotelake.functions.times import HOUR
from quotelake.jobs.writes import insert_absent
from quotelake.operators.selection import Selection
from quotelake.operators.tenancy import TenantNotSetError
from quotelake.reader import Reader
from quotelake.sources.store import Store
from tests.support import START, at, bar, make_df, records, signal, values


@pytest.fixture
def with_bars(spark, tenant_store):
    rows = [
        bar(),
        bar(ts=at(days=8), close_price=None),
        bar(tenant_id="t2", ts=at(days=9)),
    ]
    insert_absent(tenant_store.table(BARS), make_df(spark, BARS, rows))
    return tenant_store


@pytest.fixture
def signal_reader(spark, store):
    rows = [
        signal(0, ts=at(hours=hour), signal_name=name, signal_value=float(hour))
        for hour in (0, 1, 2)
        for name in ("trend", "risk")
    ]
    insert_absent(
        store.table(SIGNALS),
        make_df(spark, SIGNALS, [*rows, signal(0, provider="other")]),
    )
    return Reader(store, as_of=at(hours=2))


def test_tenant_reads_only_its_own_bars(with_bars):
    reader = Reader(with_bars, "t1")
    latest_df = reader.latest_prices(["aaa", "AAA", "none"], "acme")
    assert values(latest_df, "symbol", "price", "price_timestamp") == [
        ("AAA", None, at(days=8))
    ]
    window_df = reader.bars_window(Selection("acme", "aaa", "1m", START, at(days=8)))
    assert values(window_df, "ts", "place") == [(START, 1)]


def test_no_bars_are_visible_without_tenant(with_bars):
    assert Reader(with_bars).table(BARS).count() == 0
    with pytest.raises(TenantNotSetError):
        Reader(with_bars).latest_prices(["AAA"], "acme")


def test_registered_views_are_scoped_to_tenant(spark, with_bars):
    session = spark.newSession()
    Reader(Store(session, with_bars.root), "t2").register_views()
    assert values(session.sql("SELECT * FROM latest_prices"), "tenant_id") == ["t2"]
    assert values(session.table("data_freshness"), "table_name", "latest_time") == [
        ("bars", at(days=9)),
        ("fundamentals", None),
        ("news", None),
    ]


def test_signals_are_sorted_newest_first(signal_reader):
    def collect_signals(df):
        return [(row["signal_value"], row["signal_name"]) for row in records(df)]

    latest_df = signal_reader.latest_signals("p", "aaa", limit=3)
    assert collect_signals(latest_df) == [(2, "risk"), (2, "trend"), (1, "risk")]
    history_df = signal_reader.signal_history(
        "p", "aaa", START, at(hours=1), names=["trend"]
    )
    assert collect_signals(history_df) == [(1, "trend"), (0, "trend")]
    assert collect_signals(signal_reader.active_signals("p")) == [
        (2, "risk"),
        (2, "trend"),
    ]


def test_signal_metrics_respect_lookback_window_and_handle_missing_signals(
    signal_reader,
):
    columns = ("signal_count", "avg_value")
    assert values(
        signal_reader.signal_metrics("p", "aaa", "trend", HOUR), *columns
    ) == [(2, 1.5)]
    assert values(signal_reader.signal_metrics("p", "aaa", "silent"), *columns) == [
        (0, None)
    ]
    summary_df = signal_reader.signal_summary("p")
    assert values(
        summary_df, "total_signals", "unique_symbols", "unique_signal_types"
    ) == [(6, 1, 2)]
