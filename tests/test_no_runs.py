"""Every job on listings, on a folder whose run_listings is still empty, as before a first run."""

import inspect
import os

import pytest

from villaledger.operators.history import EmptyRunError
from villaledger.plans import approx, history, levels, lifecycle, market, matching, models, valuation
from villaledger.schema import RUN_LISTINGS

JOBS = {name: job for module in (approx, history, levels, lifecycle, market, matching, models, valuation)
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
        and [p.name for p in inspect.signature(job).parameters.values() if p.default is p.empty] == ["spark", "root"]}
MERGES = ["merge_run_into_history", "history_version_diff"]  # of one run, which is refused without listings


@pytest.fixture(scope="module")
def root(spark, data_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("new")
    for table in ("sections", "captures", "sheet_history", "pages"):
        os.symlink(f"{data_dir}/sf0.001/{table}.parquet", folder / f"{table}.parquet")
    spark.createDataFrame([], RUN_LISTINGS).write.parquet(f"{folder}/run_listings.parquet")
    return str(folder)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_runs_without_earlier_runs(spark, root, name):
    if name in MERGES:
        with pytest.raises(EmptyRunError):
            JOBS[name](spark, root)
    else:
        assert JOBS[name](spark, root).count() >= 0
