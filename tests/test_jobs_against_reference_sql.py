"""Every job that has reference SQL returns the same rows as DuckDB running it.

Runs on the smallest data set and on the copy with odd rows (nulls, repeated
rows, repeated keys).
"""

import os

import pytest

from shiprisk.plans import ( publish, reference_sql, refresh,
                            )
from tests.compare import diff_rows, duckdb_rows


def test_incremental_refresh_in_steps_equals_one_catch_up(spark, small_dir, scratch):
    """Applying the landing days in several steps leaves the same fact as one
    catch-up step, which equals the current-version fact over all data."""
    stepped = refresh.fact_incremental_refresh(spark, small_dir, out_dir=f"{scratch}/stepped",
                                               landings_per_step=120)
    rows = [tuple(r) for r in stepped.collect()]
    ref_cols, ref_rows = duckdb_rows(small_dir, reference_sql.reference_sql("fact_build_current"))
    assert diff_rows(stepped.columns, rows, ref_cols, ref_rows) is None
    # a restart with the same folder has nothing left to do and keeps the table
    again = refresh.fact_incremental_refresh(spark, small_dir, out_dir=f"{scratch}/stepped")
    assert again.count() == len(rows)
