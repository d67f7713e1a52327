import os
from pathlib import Path

import pytest

from tests import builders
from tidytill.operators.joins import BROADCAST_LIMIT_SETTING
from tidytill.operators.skew import MIN_HOT_ROWS_SETTING
from tidytill.plans.cleaning.filling import IMPUTED_FIELDS
from tidytill.runtime.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "20",
            # Use a zone with DST to verify that results don't depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    return builders.write_tables(
        tmp_path_factory.mktemp("awkward"), **builders.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def one_row_tables(tmp_path_factory) -> str:
    """Write single-row tables with zero variance and, for most fields, no value to impute from."""
    return builders.write_tables(
        tmp_path_factory.mktemp("one_row"),
        raw_orders=[builders.make_raw_order(1, **dict.fromkeys(IMPUTED_FIELDS))],
        order_history=[builders.make_clean_order(1)],
        order_updates=[builders.make_order_version(1, 1, 1, product_category=None)],
        export_lines=[{"file_id": 1, "line_no": 1, "line": "order_id"}],
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return builders.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def cluster_scale(spark):
    """Simulate large tables by disabling broadcast joins and lowering the hot-key threshold."""
    settings = {
        BROADCAST_LIMIT_SETTING: "-1",
        MIN_HOT_ROWS_SETTING: "3",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture(params=["broadcast", "salted"])
def either_scale(request):
    """Run a test with both lookup join strategies: broadcast and salted."""
    if request.param == "salted":
        request.getfixturevalue("cluster_scale")
