"""Daily refresh: retries, restarts and reruns."""

import pytest

from shiprisk.plans import refresh


def test_step_is_retried_once_and_logged(spark, scratch):
    calls = []

    def flaky():
        calls.append(1)
        if len(calls) == 1:
            raise RuntimeError("transient")

    refresh.run_step(spark, scratch, "flaky", flaky)
    assert len(calls) == 2
    refresh.run_step(spark, scratch, "flaky", flaky)   # finished steps are skipped
    assert len(calls) == 2


def test_failed_step_is_not_logged_and_reruns(spark, scratch):
    def broken():
        raise RuntimeError("down")

    with pytest.raises(RuntimeError):
        refresh.run_step(spark, scratch, "load", broken)
    done = []
    refresh.run_step(spark, scratch, "load", lambda: done.append(1))
    assert done == [1]


def test_rerun_for_same_day_gives_same_table(spark, small_dir, scratch):
    first = sorted(map(tuple, refresh.daily_refresh(spark, small_dir, "2025-06-30", out_dir=scratch).collect()),
                   key=str)
    again = sorted(map(tuple, refresh.daily_refresh(spark, small_dir, "2025-06-30", out_dir=scratch).collect()),
                   key=str)
    assert first == again and len(first) > 0
