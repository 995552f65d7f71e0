"""Test data builders and assertion helpers."""

import gzip
import json
import math
import time
from contextlib import contextmanager
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from quotelake.catalog import to_ddl
from quotelake.functions.times import instant
from quotelake.sources.dataset import SCHEMAS
from quotelake.sources.rows import from_records
from quotelake.streaming import runner

# A Thursday, so it is the first day of a seven-day chunk.
START = instant("2025-01-02T00:00:00Z")


def at(**offset):
    return START + timedelta(**offset)


def bar(**changes):
    series = {"tenant_id": "t1", "vendor": "acme", "symbol": "AAA", "timeframe": "1m"}
    return {"ts": START, **series, "close_price": 1, "volume": 10, **changes}


def delivery(seq, **changes):
    """Build a provider bar feed record received `seq` seconds after `START`."""
    key = {"provider": "p", "symbol": "AAA", "bar_interval": "5min", "ts": START}
    prices = {
        "open_price": 1.0,
        "high_price": 2.0,
        "low_price": 0.5,
        "close_price": 1.5,
    }
    ingest_metadata = {"seq": seq, "load_id": 1, "received_at": at(seconds=seq)}
    return {**ingest_metadata, **key, **prices, "volume": 10.0, **changes}


def signal(seq, **changes):
    """Build a signal feed record received `seq` seconds after `START`."""
    key = {"provider": "p", "symbol": "AAA", "ts": START, "signal_name": "trend"}
    return {
        "seq": seq,
        "received_at": at(seconds=seq),
        **key,
        "signal_value": 1.0,
        **changes,
    }


def make_tracker_call(event_id, run_id, kind, **details):
    """Build a tracker call record timestamped `event_id` seconds after `START`."""
    defaults = {
        "start": {"job_name": "job", "run_mode": "live"},
        "complete": {"status": "success"},
    }
    event = {
        "event_id": event_id,
        "run_id": run_id,
        "kind": kind,
        "event_ts": at(seconds=event_id),
    }
    return {**event, **defaults.get(kind, {}), **details}


def make_df(spark, table, records):
    """Create a DataFrame with the schema of `table`, an input table name or a table spec."""
    schema = SCHEMAS[table] if isinstance(table, str) else to_ddl(table.fields)
    return from_records(spark, records, schema)


def as_line(record):
    if isinstance(record, str):
        return record
    return json.dumps(record, default=lambda value: value.isoformat())


def landed(spark, records, kind="bars", tenant="t1", first_id=1):
    """Create a `landing_lines` DataFrame for one file from records or raw strings."""
    file_metadata = {
        "kind": kind,
        "file_path": f"{kind}.ndjson",
        "session_tenant": tenant,
    }
    numbered = enumerate(map(as_line, records), first_id)
    lines = [
        {**file_metadata, "line_id": line_id, "line_text": text}
        for line_id, text in numbered
    ]
    return make_df(spark, "landing_lines", lines)


def write_lines(path, records):
    path.parent.mkdir(parents=True, exist_ok=True)
    content = "".join(f"{as_line(record)}\n" for record in records).encode()
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)
    return str(path)


def land_and_stream(spark, landing_dir, table, rows, **options):
    """Write any `rows` to a new Parquet file and return a stream of all files in `landing_dir`."""
    landing_dir.mkdir(exist_ok=True)
    if rows:
        arrow_table = make_df(spark, table, rows).toArrow()
        pq.write_table(
            arrow_table, landing_dir / f"{time.time_ns()}.parquet", **options
        )
    return runner.read_file_stream(spark, landing_dir, SCHEMAS[table])


def read_part_lines(directory):
    """Read the lines of all part files under `directory`, ordered by path."""
    parts = sorted(Path(directory).rglob("part-*"))
    contents = (
        (
            gzip.decompress(part.read_bytes())
            if part.suffix == ".gz"
            else part.read_bytes()
        )
        for part in parts
    )
    return b"".join(contents).decode().splitlines()


def records(df):
    """Collect a DataFrame as a list of dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def values(df, *columns):
    """Collect the sorted values of one column, or sorted tuples for multiple columns."""
    rows = sorted(
        (tuple(row.values()) for row in records(df.select(*columns))), key=_row_sort_key
    )
    return rows if columns[1:] else [value for (value,) in rows]


def assert_records_equal(actual, expected):
    """Assert that two lists of dicts match in any order, allowing for float summation error."""
    assert len(actual) == len(expected)
    ordered = (
        sorted(rows, key=lambda row: _row_sort_key(row.values()))
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(*ordered):
        assert list(actual_row) == list(expected_row)
        approx_floats = {
            name: pytest.approx(value, rel=1e-9, abs=1e-12, nan_ok=True)
            for name, value in expected_row.items()
            if isinstance(value, float) and value != actual_row[name]
        }
        assert actual_row == expected_row | approx_floats


def _row_sort_key(row):
    def value_sort_key(value):
        if value is None:
            return (0,)
        if isinstance(value, float):
            return (2,) if math.isnan(value) else (1, round(value, 6))
        return (1, _row_sort_key(value) if isinstance(value, list) else value)

    return [value_sort_key(value) for value in row]


@contextmanager
def jobs_of(spark):
    """Yield a list that is filled on exit with the IDs of the Spark jobs run inside the block."""
    sc = spark.sparkContext
    job_group = str(time.time_ns())
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids.extend(sc.statusTracker().getJobIdsForGroup(job_group))


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""
