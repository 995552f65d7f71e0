"""Generate a small edge-case dataset with ties, nulls, duplicates, hot keys and boundary values.

All data, including the malformed lines, is synthetic. Values are drawn from short lists so that
keys collide often, and sequence numbers are sparse so that they span many blocks.
"""

import math
import random
from datetime import date, timedelta

import pyarrow.parquet as pq

from quotelake.catalog import BARS, FUNDAMENTALS, NEWS, OPTIONS, PRICE_COLUMNS
from quotelake.functions.times import DAY, MICROSECOND, MINUTE, SECOND, instant
from quotelake.plans.defaults import AS_OF
from quotelake.sources.dataset import SCHEMAS
from tests.support import as_line, make_df

NOW = instant(AS_OF)
TENANT_NAMES = {
    "a": "amber_heron",
    "s": "slate_heron",
    "j": "jade_heron",
    "x": "busy",
    "e": "idle",
}
BOUNDARY_TIMESTAMPS = [
    NOW,
    NOW + DAY,
    NOW - MINUTE,
    NOW - 5 * MINUTE,
    NOW - 15 * MINUTE,
    NOW - DAY,
    NOW - 7 * DAY,
    NOW - 90 * DAY,
    *map(
        instant, ("2025-02-01", "2025-03-01", "2025-05-01", "2025-06-15", "1969-12-25")
    ),
]
TITLES = [
    'say "hi", twice',
    "back\\slash\\",
    "two\nlines\r\n",
    " padded\t",
    "",
    "#1",
    "Größe 📈",
]
MALFORMED_LINES = [
    "",
    " \t",
    "# note",
    '  # {"a": 1}',
    "null",
    "[1]",
    '{"ts": ',
    '{"a": 1} x',
    "{}",
]
INVALID_VALUES = [
    None,
    "n/a",
    "7",
    7.0,
    0.5,
    "1.00005",
    1e26,
    -1,
    True,
    [],
    "x" * 60,
    "2025-02-30",
]
JSON_TEXTS = [
    None,
    '{"a": 1, "b": "é"}',
    '{"b":"\\u00e9","a":1.0}',
    '{"a": 100}',
    '{"a": 1e2}',
    '{"a": "100"}',
    "[1, 2]",
    "[2, 1]",
    '{"cut": ',
    "plain",
]


def write_dataset(spark, output_dir, seed):
    generator = _DataGenerator(seed)
    for table_name in SCHEMAS:
        rows = getattr(generator, table_name)()
        generator.shuffle(rows)
        pq.write_table(
            make_df(spark, table_name, rows).toArrow(),
            output_dir / f"{table_name}.parquet",
        )


class _DataGenerator(random.Random):
    def pick(self, *options):
        return self.choice(options)

    def mostly(self, common_value, *rare_values):
        return (
            common_value if self.random() < 0.9 else self.choice(rare_values or [None])
        )

    def time(self):
        return self.choice(BOUNDARY_TIMESTAMPS) + self.pick(-1, 0, 0, 1) * MICROSECOND

    def with_copies(self, rows):
        return rows + self.choices(rows, k=len(rows) // 10) + rows[:1] * 40

    def numbers(self, count):
        return sorted(self.sample(range(-100_000, 900_000), count))

    def owner(self):
        return {
            "tenant_id": self.pick("a", "a", "a", "s", "x", "nobody"),
            "vendor": self.pick("varnex", "varnex", "Varnex", 'é "b", c'),
            "symbol": self.pick("ZYQX", "ZYQX", "zyqx", "ÉA "),
        }

    def stored(self, spec, make_row, count):
        audit_columns = ("created_at", "updated_at")
        rows = [
            make_row() | {name: self.time() for name in audit_columns}
            for _ in range(count)
        ]
        return list(
            {tuple(row[name] for name in spec.key): row for row in rows}.values()
        )

    def bar(self):
        prices = {
            name: self.pick(None, 0, 1e-8, 2.5, -3, 99999999999.25)
            for name in PRICE_COLUMNS
        }
        timeframe = self.pick("1m", "1m", "5m", "1s", "1d")
        volume = self.pick(None, 0, 7, 10**15)
        key = {"ts": self.time(), **self.owner(), "timeframe": timeframe}
        return {**key, **prices, "volume": volume}

    def filing(self):
        financials = {
            "eps": self.pick(None, -0.0001, 2),
            "net_income": self.pick(None, 10**15, 0.01),
        }
        return {"as_of": self.time(), **self.owner(), **financials}

    def story(self):
        return {
            "id": f"id-{self.randrange(200)}",
            "published_at": self.choice(BOUNDARY_TIMESTAMPS[5:9]),
            **self.owner(),
            "symbol": self.pick(None, "ZYQX", ""),
            "title": self.choice(TITLES),
            "url": self.pick(None, "", "https://example.com/?a=1,2"),
            "sentiment_score": self.pick(None, -1, 0, 0.0001, 0.3333),
        }

    def option(self):
        contract = {
            "expiry": date(2025, 9, 19),
            "option_type": self.pick("C", "P"),
            "strike": 12.5,
        }
        greeks = {
            "gamma": self.pick(None, 0, 1e-8),
            "delta": -0.5,
            "oi": self.pick(None, 3),
        }
        return {"ts": self.time(), **self.owner(), **contract, **greeks}

    def tenants(self):
        ttl_configs = [
            '{"price_ttl":60,"news_ttl":"5"}',
            '{"news_ttl":86400,"price_ttl":1.5}',
            "[",
        ]
        entries = [
            {"config_key": "data_freshness", "config_value": text}
            for text in ttl_configs
        ]
        api_configs = [entries, [None, *entries[1:]], None, entries[2:], []]
        timestamps = {"created_at": NOW, "updated_at": NOW}
        return [
            {"id": tenant, "tenant_id": name, "api_config": config, **timestamps}
            for (tenant, name), config in zip(TENANT_NAMES.items(), api_configs)
        ]

    def bars(self):
        return self.stored(BARS, self.bar, 1200)

    def fundamentals(self):
        return self.stored(FUNDAMENTALS, self.filing, 100)

    def news(self):
        return self.stored(NEWS, self.story, 400)

    def options_snap(self):
        return self.stored(OPTIONS, self.option, 200)

    def feed_row(self, seq):
        aligned_ts = instant("2025-05-31T23:30") + self.randrange(14) * 5 * MINUTE
        return {
            "seq": seq,
            "received_at": self.time(),
            "provider": self.mostly("p", "P", "P", None),
            "symbol": self.mostly(self.pick("ZYQX", "zyqx"), "éa ", "éa ", None),
            "ts": self.pick(
                NOW,
                aligned_ts,
                aligned_ts,
                aligned_ts,
                aligned_ts,
                aligned_ts + 90 * SECOND,
                self.time(),
            ),
        }

    def ohlcv_feed(self):
        rows = [
            {
                **self.feed_row(seq),
                "load_id": self.randrange(300),
                "bar_interval": self.pick("5min", "5min", "5min", "1min", "1h", "1d"),
                **{
                    name: self.mostly(1.0, math.nan, 0.0, -0.0)
                    for name in (*PRICE_COLUMNS, "volume")
                },
                "close_price": self.mostly(
                    self.pick(1, 1.25, 2), None, math.inf, math.nan, 0.0
                ),
            }
            for seq in self.numbers(700)
        ]
        return self.with_copies(rows)

    def signal_feed(self):
        rows = [
            {
                **self.feed_row(seq),
                "signal_name": self.mostly(
                    self.pick("trend_score", "mean_revert"), "Trend", None
                ),
                "signal_value": self.mostly(
                    self.pick(1.0, self.random()), None, math.nan, -0.0
                ),
                "score": self.mostly(None, math.nan, 0.5),
                "metadata": self.choice(JSON_TEXTS),
            }
            for seq in self.numbers(1500)
        ]
        return self.with_copies(rows)

    def spoiled(self, record):
        """Return a copy of `record` that may have an invalid value, a missing field or both."""
        record = dict(record)
        if self.random() < 0.4:
            record[self.choice(list(record))] = self.choice(INVALID_VALUES)
        if self.random() < 0.1:
            del record[self.choice(list(record))]
        return record

    def csv_line(self):
        fields = [
            "" if value is None else str(value)
            for value in self.spoiled(self.bar()).values()
        ]
        quoted = (
            (
                '"' + field.replace('"', '""') + '"'
                if '"' in field or self.pick(0, 1)
                else field
            )
            for field in fields
        )
        return ",".join(quoted)

    def dead_letter(self):
        count = self.randrange(6)
        items = [
            self.mostly(self.spoiled(self.bar()), "text", None) for _ in range(count)
        ]
        error = self.pick("Read TIMEOUT", "bad row", "", "busy\nagain")
        return {"ts": self.pick(1.5, 20), "error": error, "items": items + items[:1]}

    def feedback(self):
        return {
            "coordinator_id": self.pick("c1", "c2", ""),
            "queue_size": self.pick(0, 1, 5.0, 400),
            "capacity": self.pick(3, 128, 333),
            "level": self.pick("ok", "soft", "hard", "OK"),
            "ts": self.pick(1, 2.5),
            "source": "relay",
            "reason": self.pick("", "slow", None),
        }

    def health(self):
        unhealthy = ({}, None, "up", {"state": "Healthy"})
        components = [self.mostly({"state": "healthy"}, *unhealthy) for _ in range(2)]
        return {
            "service": self.pick("s", "S"),
            "ts": self.pick(1, 2.0, 2),
            "components": components,
        }

    def document(self, directories):
        name = self.pick("A", "B", "C.d", "_metadata")
        invalid_paths = ("A.json", "a/b/A.json", "v1/A.txt")
        path = self.mostly(f"{self.choice(directories)}/{name}.json", *invalid_paths)
        metadata_texts = [
            '{"track": "v2", "version": "1"}',
            '{"track": 2, "fetched_at": "then"}',
            "[",
        ]
        schemas = [
            '{"a": [1, 2], "b": "é"}',
            '{"b":"\\u00e9",\n"a":[1,2]}',
            '{"a": [2, 1]}',
        ]
        texts = metadata_texts if name == "_metadata" else [*schemas, "[]", "{"]
        return {"file_path": path, "line_text": self.choice(texts)}

    def landing_lines(self):
        factories = {
            "bars": self.bar,
            "fundamentals": self.filing,
            "news": self.story,
            "options": self.option,
            "dead_letter": self.dead_letter,
            "feedback": self.feedback,
            "health": self.health,
        }
        lines = [
            {
                "kind": kind,
                "line_text": self.mostly(
                    as_line(self.spoiled(factory())), *MALFORMED_LINES
                ),
            }
            for kind, factory in factories.items()
            for _ in range(300)
        ]
        lines += [
            {"kind": "bars_csv", "line_text": self.csv_line()} for _ in range(400)
        ]
        lines += [{"kind": "schema_local", **self.document("stuvw")} for _ in range(60)]
        lines += [
            {"kind": "schema_registry", **self.document(["v1", "v2"])}
            for _ in range(20)
        ]
        self.shuffle(lines)
        return [
            {
                "line_id": line_id,
                "file_path": f"{line['kind']}/{self.randrange(4)}",
                "session_tenant": self.mostly("a", None, "nobody", "x"),
                **line,
            }
            for line_id, line in zip(self.numbers(len(lines)), lines)
        ]

    def run_events(self):
        rows = [
            {
                "event_id": event_id,
                "run_id": self.pick(0, self.randrange(250), self.randrange(250)),
                "kind": self.pick(
                    "start", "start", "progress", "progress", "complete", "pause"
                ),
                "event_ts": self.time() + self.pick(0, 0, 500, 5_000_000) * MICROSECOND,
                "job_name": self.mostly("load", None, "Load"),
                "provider": self.pick(None, "", "p", "unknown"),
                "run_mode": self.mostly("live", "backfill", "test", None),
                "config": self.choice(JSON_TEXTS),
                "metadata": self.choice(JSON_TEXTS),
                "rows_written": self.pick(None, 5, -1),
                "rows_failed": self.pick(None, 1),
                "symbols": self.pick(None, [], ["B", None, "A"]),
                "min_ts": self.mostly(self.time()),
                "max_ts": self.mostly(self.time()),
                "heartbeat": self.pick(None, True, False),
                "status": self.pick("success", "failure", "cancelled", "running", None),
                "error_message": self.pick(None, "", "broke"),
            }
            for event_id in self.numbers(1200)
        ]
        return self.with_copies(rows)

    def outbox_requests(self):
        rows = [
            {
                "request_id": request_id,
                "tenant_id": self.mostly(self.pick("a", "x"), None, "amber_heron"),
                "idempotency_key": self.pick(
                    "hot", "Hot ", None, *[f"k{self.randrange(60)}"] * 3
                ),
                "job_type": self.mostly("export"),
                "payload": self.pick(*JSON_TEXTS, "null", "7", "", "{} {}"),
                "status": self.pick(None, "queued", "failed", "Queued"),
                "priority": self.mostly(self.pick(None, "urgent"), "top"),
                "retries": self.pick(None, 2),
                "created_at": self.time(),
            }
            for request_id in self.numbers(400)
        ]
        return self.with_copies(rows)

    def coordinator_log(self):
        rows = [
            {
                "entry_id": entry_id,
                "coordinator_id": self.mostly("hot", "c1", "c2"),
                "ts": self.time(),
                "op": self.pick("put", "put", "get", "write"),
                "queue_size": self.mostly(self.randrange(11), None, 2**31 - 1),
                "capacity": self.mostly(10, None, 0, 1, 2, 2**31 - 1),
                "sink": self.pick("bars", "news", "Bars", None),
                "batch_rows": self.pick(None, 2**31 - 1),
                "attempt": self.pick(None, -1, 1, 4, 5, 90),
                "latency_s": self.pick(
                    None, math.nan, -math.inf, 0.025, 99.0, self.random()
                ),
                "status": self.pick("success", "failure", "failure", None),
                "error_type": self.pick(None, "TimeoutError", "Time"),
                "error_message": self.pick(None, "out of room", "DEADLOCK"),
            }
            for entry_id in self.numbers(1500)
        ]
        return self.with_copies(rows)

    def series(self, metric, next_value, **labels):
        value, ts = 0.0, NOW - timedelta(hours=3)
        while ts < NOW + 2 * MINUTE:
            ts += self.mostly(MINUTE, 0 * SECOND, 7 * SECOND, 53 * SECOND, 5 * MINUTE)
            ts += 6 * MINUTE * (self.random() < 0.01)
            value = float(next_value(value))
            sample = self.mostly(value, value, value, value, value, math.nan, math.inf)
            yield {"metric": metric, **labels, "ts": ts, "sample_value": sample}

    def metric_samples(self):
        def make_counter(*increments):
            return lambda value: value * (self.random() > 0.02) + self.choice(
                increments
            )

        def make_gauge(*levels):
            return lambda value: (
                self.choice(levels) if self.random() < 0.04 else value or levels[0]
            )

        drift_times = [NOW.timestamp() - age for age in (7000, 1800, 175000)]
        value_generators = {
            "coord_items_submitted_total": make_counter(0, 2.5),
            "worker_batches_written_total": make_counter(0, 1),
            "worker_write_errors_total": make_counter(0, 0, 3),
            "coord_queue_depth": make_counter(1, 2),
            "coord_circuit_state": make_gauge(1, 2),
            "schema_drift_total": make_counter(0, 6, 6, 6),
            "schema_registry_errors_total": make_counter(0, 0, 0, 1),
            "schema_drift_active_total": make_gauge(1, 2, 3, -1),
            "registry_sync_age_seconds": make_gauge(301, 300),
            "schema_drift_last_detected_timestamp": make_gauge(0, *drift_times),
        }
        label_sets = [
            {"emitter": "e1"},
            {"emitter": "e1", "worker": "w", "schema_name": "A"},
            {"emitter": "e2", "track": "v1", "cause": "c"},
        ]
        rows = []
        for labels in label_sets:
            for metric, next_value in value_generators.items():
                rows += self.series(metric, next_value, **labels)
            for increment, le in enumerate((None, 0.1, 1.0, math.inf)):
                bucket_metric = "worker_write_latency_seconds_bucket"
                rows += self.series(
                    bucket_metric, make_counter(0, increment), le=le, **labels
                )
        return self.with_copies(rows)
