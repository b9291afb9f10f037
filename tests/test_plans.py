"""Physical-plan checks: the shuffles and operators each job should have."""

from barforge.operators import bars as B
from barforge.plans import catalog
from barforge.plans.quotes import normalized_quotes


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_bars_shuffle_once_on_their_key(spark, sf_small):
    records = catalog.quote_records(spark, sf_small)
    plan = _plan(B.minute_bars(normalized_quotes(records)))
    # exchanges the aggregate requires; a small scan's spread over the cores is separate
    keyed = [line for line in plan.splitlines() if "Exchange" in line and "ENSURE_REQUIREMENTS" in line]
    assert len(keyed) == 1 and "symbol" in keyed[0] and "window_start" in keyed[0]
    spread = [line for line in plan.splitlines() if "REPARTITION_BY_NUM" in line]
    assert all("seq" in line for line in spread)


def test_no_python_between_decoding_and_bars(spark, sf_small):
    records = catalog.quote_records(spark, sf_small)
    plan = _plan(B.daily_bars(normalized_quotes(records)))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_scan_reads_only_needed_columns(spark, sf_small):
    from barforge.operators import serving
    plan = _plan(serving.top_volumes(catalog.served_bars_1m(spark, sf_small)))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line]
    main = [s for s in schemas if "volume_sum" in s]
    assert main and "close" not in main[0] and "ingest_ts" not in main[0]
