"""Results do not depend on how many shuffle partitions the session uses."""

import pytest

from shiprisk.plans import analysis, ingest, validation


@pytest.mark.parametrize("job", [validation.bucket_stats, validation.weight_sweep,
                                 analysis.route_delay_percentiles, ingest.shipments_upsert,
                                 analysis.top_delayed_trucks])
def test_same_result_with_other_partitioning(spark, small_dir, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for partitions in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            results.append(sorted(map(tuple, job(spark, small_dir).collect()), key=str))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
