from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from urllib.parse import urlparse

import pytest

from cartwright.parallel import run_concurrently
from cartwright.sources.scratch import materialize, temporary_steps
from cartwright.sources.warehouse import Warehouse
from tests.support import SimulatedCrash


def new_step(spark):
    return Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path).parent


def test_temporary_steps_removes_only_directories_created_in_scope(spark):
    existing_dir = new_step(spark)
    with temporary_steps(spark), ThreadPoolExecutor() as other_job_pool:
        scoped_dirs = [
            new_step(spark),
            *run_concurrently(spark, lambda: new_step(spark)),
        ]
        other_job_dir = other_job_pool.submit(new_step, spark).result()
        result = Warehouse(spark).replace("result", materialize(spark.range(3)))
        assert all(path.exists() for path in scoped_dirs)
    assert not any(path.exists() for path in scoped_dirs)
    assert existing_dir.exists() and other_job_dir.exists()
    assert result.count() == 3


def test_inner_scope_failure_preserves_outer_scope_directories(spark):
    with temporary_steps(spark):
        outer_dir_before = new_step(spark)
        with pytest.raises(SimulatedCrash), temporary_steps(spark):
            inner_dir = new_step(spark)
            raise SimulatedCrash("stopped after one step")
        outer_dir_after = new_step(spark)
        assert outer_dir_before.exists() and not inner_dir.exists()
    assert not outer_dir_before.exists() and not outer_dir_after.exists()
