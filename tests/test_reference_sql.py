"""Every job that has a reference query must return exactly its rows.

Jobs are found by convention: a module constant ``NAME_SQL`` is the
reference query of the module function ``name``. Both the generated tables
and the irregular copy (nulls, repeated rows, repeated keys) are checked.
"""

import importlib

import pytest

from tests.oracle import assert_matches, duck

MODULES = ["common", "lines", "corpus_stats", "stopwords", "files", "stored", "rankings", "timeline", "similarity", "vocabulary", "lookups"]


def _jobs():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"lexoverlap.plans.{m}")
        for name in sorted(vars(mod)):
            if name.endswith("_SQL") and callable(getattr(mod, name[:-4].lower(), None)):
                out.append((m, name[:-4].lower()))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,job", _jobs())
def test_job_matches_reference_sql(spark, data_root, folder, module, job):
    mod = importlib.import_module(f"lexoverlap.plans.{module}")
    tables = f"{data_root}/{folder}"
    sql = getattr(mod, job.upper() + "_SQL")
    assert_matches(getattr(mod, job)(spark, tables), duck(tables), sql)
