"""Every job that states its result as SQL is compared with that SQL, on the small
tables and on the copy with nulls, repeated rows and repeated keys."""

import importlib
import os

import pytest

from tests.oracle import compare

MODULES = ["demand", "inventory", "events", "campaigns", "regional", "profiling", "features",
           "forecasting", "impact", "reporting", "streams"]


def _cases():
    cases = []
    for mod_name in MODULES:
        try:
            mod = importlib.import_module(f"shelfcast.plans.{mod_name}")
        except ModuleNotFoundError:
            continue
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = getattr(mod, attr[:-4].lower(), None)
                if callable(fn):
                    cases.append(pytest.param(fn, getattr(mod, attr), id=f"{mod_name}.{fn.__name__}"))
    return cases


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", _cases())
def test_job_matches_sql(spark, data_root, job, sql, folder):
    data_dir = os.path.join(data_root, folder)
    compare(job(spark, data_dir), data_dir, sql)
