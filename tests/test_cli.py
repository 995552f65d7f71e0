import json

import pytest

from quotelake.catalog import BARS
from quotelake.cli import main
from quotelake.jobs.tracker import Run
from tests.support import START, at, bar, delivery, make_df, signal, values, write_lines


@pytest.fixture
def cli(store, capsys):
    """Run a command on the store, check its exit status and return the printed JSON lines."""

    def run(command, *arguments, status=0):
        assert main([command, "--store", store.root, *map(str, arguments)]) == status
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run


def test_tenant_bars_lifecycle_from_ingest_to_purge(cli, tmp_path):
    tenant_args = ("--tenant", "desk")
    (tenant,) = cli("add-tenant", "desk")
    bars = [
        bar(tenant_id=tenant["id"], ts=at(days=day), close_price=day) for day in (0, 9)
    ]
    path = write_lines(tmp_path / "bars.ndjson", bars)
    assert cli("ingest-ndjson", "bars", path, *tenant_args)[0]["inserted"] == 2
    assert cli("latest-prices", "acme", "aaa", *tenant_args)[0]["price"] == 9
    assert cli("refresh-daily-bars") == [{"inserted": 2, "updated": 0}]
    assert cli("sql", "SELECT count(*) AS days FROM daily_bars", *tenant_args) == [
        {"days": 2}
    ]

    assert (
        cli("dump-ndjson", "bars", tmp_path / "a.gz", *tenant_args, "--symbol", "aaa")[
            0
        ]["bytes"]
        > 0
    )
    cli("dump-csv", "bars", tmp_path / "b", *tenant_args, "--delimiter", "|")
    assert sum(export["row_count"] for export in cli("dump-all", tmp_path / "c")) == 2
    (retention,) = cli("apply-retention", "bars", 1, "--as-of", at(days=9), status=1)
    assert (retention["deleted"], len(retention["files_left"])) == ({"bars": 1}, 1)
    (restored,) = cli(
        "restore-csv", "bars", tmp_path / "b", *tenant_args, "--delimiter", "|"
    )
    assert (restored["inserted"], restored["updated"]) == (1, 1)
    assert (
        cli("replay-dead-letters", "bars", tmp_path / "none", *tenant_args)[0][
            "skipped_lines"
        ]
        == 0
    )

    assert [chunk["compacted"] for chunk in cli("compact", "bars")] == [True, True]
    assert [(row["sink"], row["batches"]) for row in cli("write-totals")] == [
        ("bars", 3)
    ]
    (purge,) = cli("purge-tenants", "desk", status=1)
    assert (
        purge["deleted"] == {"bars": 2, "daily_bars": 2, "tenants": 1}
        and not purge["finished"]
    )
    assert set(purge["files_left"]) < set(cli("obsolete-files")[0])


def test_feed_load_and_run_tracking_commands(spark, store, cli, tmp_path):
    def write_parquet(table, rows):
        make_df(spark, table, rows).write.parquet(str(tmp_path / table))
        return tmp_path / table

    bars_path = write_parquet(
        "ohlcv_feed", [delivery(1), delivery(2, ts=at(minutes=15))]
    )
    assert cli("run-loads", bars_path) == [{"status": "success", "count": 1}]
    assert cli("write-bars", bars_path)[0]["unchanged"] == 2
    assert (
        cli("write-signals", write_parquet("signal_feed", [signal(1)]))[0]["inserted"]
        == 1
    )
    assert cli("plan-backfills") == [{"queued": 1}]
    request = {"request_id": 1, "created_at": START}
    assert (
        cli("enqueue", write_parquet("outbox_requests", [request]))[0]["rejected"] == 1
    )

    run = Run.start(store, "silent")
    cli("sync-runs")
    assert [row["job_name"] for row in cli("recent-runs")] == [
        "silent",
        "provider_load",
    ]
    assert [row["run_id"] for row in cli("stuck-runs")] == [run.run_id]
    assert cli("clean-up-runs") == [{"deleted": 1}] and cli("show-run", 1) == []


def test_stream_once_processes_available_files_and_stops(cli, tmp_path):
    for seq in (1, 2):
        write_lines(tmp_path / f"feed/{seq}.json", [signal(seq)])
    options = ("--format", "json", "--once", "--max-files", 1)
    (totals,) = cli("stream", "signals", tmp_path / "feed", *options)
    assert (totals["batches"], totals["submitted"], totals["inserted"]) == (2, 2, 1)


def test_throttle_finish_drains_queue_and_reports_overflow(cli, tmp_path):
    write_lines(tmp_path / "feed/all.json", [signal(seq) for seq in (3, 1, 2)])
    options = ("--capacity", 2, "--pace", 1, "--strategy", "drop_oldest")
    (report,) = cli(
        "throttle", "slow", tmp_path / "feed", *options, "--format", "json", "--finish"
    )
    assert report == {
        "offered": 3,
        "delivered": 2,
        "refused": 0,
        "dropped": 1,
        "waiting": 0,
    }


def test_gzip_stream_preserves_line_order_with_max_rows(tenant_store, cli, tmp_path):
    write_lines(
        tmp_path / "drops/a.ndjson.gz", [bar(volume=volume) for volume in (3, 1, 2)]
    )
    options = ("--tenant", "one", "--once", "--max-rows", 2)
    (totals,) = cli("stream-ndjson", "bars", tmp_path / "drops", *options)
    assert (totals["batches"], values(tenant_store.read(BARS), "volume")) == (2, [2])


def test_ndjson_stream_resumes_with_new_files(tenant_store, cli, tmp_path):
    command = ("stream-ndjson", "bars", tmp_path / "drops", "--tenant", "one", "--once")
    write_lines(
        tmp_path / "drops/b.ndjson", [bar(volume=1), bar(symbol="b"), bar(volume=2)]
    )
    cli(*command)
    write_lines(
        tmp_path / "drops/a.ndjson.gz", [bar(symbol="B", volume=3), bar(tenant_id="t2")]
    )
    (totals,) = cli(*command)
    assert (totals["batches"], totals["submitted"], totals["rejected"]) == (2, 5, 1)
    assert values(tenant_store.read(BARS), "symbol", "volume") == [("AAA", 2), ("B", 3)]


def test_exit_status_reports_drift_and_invalid_arguments(cli, tmp_path):
    write_lines(tmp_path / "registry/v1/A.json", [{"a": 1}])
    for status in (0, 1):
        write_lines(tmp_path / "local/service/A.json", [{"a": 1 + status}])
        folders = (tmp_path / name for name in ("local", "registry", f"report{status}"))
        cli("check-drift", *folders, status=status)
    cli("compact", "no_such_table", status=2)
    cli("latest-prices", "acme", "aaa", "--tenant", "no_such_tenant", status=2)
    cli("write-bars", tmp_path / "no_such_file", status=2)


def test_imports_dataset_and_runs_plan(cli, data_root, capsys):
    assert cli("import", data_root / "sf0.001")[0]["tenants"] > 0
    assert main(["plan", "signal_catalog", str(data_root / "sf0.001")]) == 0
    assert "signal_name" in json.loads(capsys.readouterr().out.splitlines()[0])
