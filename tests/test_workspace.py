"""Test concurrent execution of independent actions."""

import time
from threading import Barrier

import pytest

from siteroster.workspace import stage, run_concurrently
from tests.support import count_rows_read


def test_actions_run_concurrently_and_return_results_in_order(spark):
    barrier = Barrier(2, timeout=60)

    def wait_and_return(result):
        barrier.wait()
        return result

    assert run_concurrently(
        spark, lambda: wait_and_return("first"), lambda: wait_and_return("second")
    ) == ["first", "second"]
    assert run_concurrently(spark) == []


def test_actions_inherit_caller_job_group(spark):
    first_df = stage(spark.range(5))
    second_df = stage(spark.range(7))
    assert (
        count_rows_read(
            spark, lambda: run_concurrently(spark, first_df.collect, second_df.collect)
        )
        == 12
    )


def test_exception_is_raised_after_running_actions_finish(spark):
    completed = []

    def fail():
        raise InterruptedError

    def finish_after_delay():
        time.sleep(0.2)
        completed.append(True)

    with pytest.raises(InterruptedError):
        run_concurrently(spark, fail, finish_after_delay)
    assert completed
