"""Test each job against its SQL definition on stored, edge-case and empty tables."""

import json
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest
from tidemart.catalog import get_jobs
from tidemart.definitions import load_sql_definitions
from tidemart.operators.sequences import HOT_KEY_SETTING

JOBS = get_jobs()
DEFINITIONS = load_sql_definitions()

# Results must not depend on Spark configuration. The edge-case tables use the query plans meant for large tables.
SETTINGS = {
    "stored": {"spark.sql.ansi.enabled": "false"},
    "empty": {},
    "awkward": {
        HOT_KEY_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "5",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    },
}


@pytest.fixture(scope="module")
def folders(stored_data, awkward, empty) -> dict[str, str]:
    return {"stored": str(stored_data / "sf0.01"), "awkward": awkward, "empty": empty}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected jobs concurrently and yield their futures. One job on tiny tables leaves most cores idle."""

    def run_job(name: str, tables: str) -> pa.Table:
        session = spark.newSession()
        for key, value in SETTINGS[tables].items():
            session.conf.set(key, value)
        return JOBS[name](session, folders[tables]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_job, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


def normalize_json_column(table: pa.Table) -> pa.Table:
    """Canonicalize the JSON in the ``data`` column, since its formatting is unspecified."""
    if "data" not in table.column_names:
        return table
    normalized = [
        json.dumps(json.loads(text, parse_int=float), sort_keys=True)
        for text in table["data"].to_pylist()
    ]
    return table.set_column(
        table.column_names.index("data"), "data", pa.array(normalized, pa.string())
    )


@pytest.mark.parametrize("tables", ["awkward", "empty"])
@pytest.mark.parametrize("name", [name for name in JOBS if name not in DEFINITIONS])
def test_job_without_sql_definition_handles_edge_case_input(results, name, tables):
    assert bool(results[name, tables].result().num_rows) == (tables == "awkward")
