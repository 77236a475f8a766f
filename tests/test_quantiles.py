"""Latency quantiles against a brute-force rank check."""

import bisect
from collections import defaultdict

from pyspark.sql import functions as F

from logtally.plans import recharge as P


def test_quantiles_within_rank_error(spark, sf_mid):
    m = P.measures(spark, sf_mid).where(F.col("success") == 1)
    groups = defaultdict(list)
    for day, prov, lat in m.select("day", "province", "latency_ms").collect():
        groups[(day, prov)].append(lat)
    out = P.recharge_latency_quantiles(spark, sf_mid).collect()
    assert len(out) == len(groups)
    for day, prov, orders, p50, p95 in out:
        values = sorted(groups[(day, prov)])
        n = len(values)
        assert orders == n
        for q, v in ((0.5, p50), (0.95, p95)):
            assert v in values
            below = bisect.bisect_left(values, v)
            at_or_below = bisect.bisect_right(values, v)
            assert below <= (q + 0.01) * n
            assert at_or_below >= (q - 0.01) * n
