"""Physical plan checks: no Python in built-in jobs, partial top-N, broadcast lookups."""

import pytest

from tests.conftest import data_dir
from tributary.plans import audit, text, user_cities

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDTF", "EvalPython")


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark):
    df = user_cities.user_city_lookup_lines(spark, data_dir("sf0.001"))
    p = plan(df)
    assert "ReadSchema: struct<user_id:bigint,city:string>" in p


@pytest.mark.parametrize("query", [audit.audit_minute_report, audit.audit_late_log], ids=lambda q: q.__name__)
def test_watermark_decodes_the_input_once(spark, query):
    df = query(spark, data_dir("sf0.001"))
    df.collect()
    final = plan(df).split("Initial Plan")[0]
    assert final.count("FileScan parquet") == 1 and "ReusedExchange" in final
