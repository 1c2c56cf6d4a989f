"""Check that every job with a DuckDB reference query returns the same rows as that query."""

import importlib
import importlib.util

import pytest

from faultloom.cli import jobs
from tests import plant
from tests.comparing import assert_tables_equal, connect


def _get_reference_sql(job) -> str | None:
    module_name = f"{job.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job.__name__.upper(), None)


JOBS_WITH_SQL = [name for name, job in jobs().items() if _get_reference_sql(job)]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("data", ["plant_dir", "sample_dir"])
def test_job_matches_reference_sql(spark, request, data, name):
    data_dir = request.getfixturevalue(data)
    job = jobs()[name]
    assert_tables_equal(
        job(spark, data_dir),
        connect(data_dir).sql(_get_reference_sql(job)).to_arrow_table(),
    )


@pytest.mark.parametrize(
    "name", ["score_uploaded_files", "score_batch_requests", "what_if_scenarios"]
)
@pytest.mark.parametrize(
    "row", [0, 1, 3], ids=["sensors only", "all row features", "single leaf"]
)
def test_scoring_matches_reference_sql_across_live_model_configs(
    spark, tmp_path, row, name
):
    data_dir = plant.write(
        tmp_path,
        plant.tables() | {"model_configs": plant.tables()["model_configs"].take([row])},
    )
    job = jobs()[name]
    assert_tables_equal(
        job(spark, data_dir),
        connect(data_dir).sql(_get_reference_sql(job)).to_arrow_table(),
    )
