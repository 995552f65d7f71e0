import os
from pathlib import Path

import pytest

from quotelake.catalog import TENANTS, to_ddl
from quotelake.jobs.writes import insert_absent
from quotelake.session import build_session
from quotelake.sources.rows import from_records
from quotelake.sources.store import Store

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            # Test jobs are tiny, so zeroing default-sized memory pages would dominate their runtime.
            "spark.buffer.pageSize": "1m",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "store")


@pytest.fixture
def tenant_store(store):
    """Return a store seeded with tenants `t1` (short name `one`) and `t2` (`two`)."""
    tenants = [{"id": "t1", "tenant_id": "one"}, {"id": "t2", "tenant_id": "two"}]
    insert_absent(
        store.table(TENANTS), from_records(store.spark, tenants, to_ddl(TENANTS.fields))
    )
    return store
