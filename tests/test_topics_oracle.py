"""Topic-position jobs against independent DuckDB SQL at sf0.01."""

import pytest

from logtally.plans import topics as T
from logtally.plans import topics_sql as S
from tests.oracle import assert_matches

CASES = [
    ("resume_from_offsets", S.RESUME_FROM_OFFSETS_SQL),
    ("offset_ranges", S.OFFSET_RANGES_SQL),
    ("offset_store_merge", S.OFFSET_STORE_MERGE_SQL),
    ("decode_topic_records", S.DECODE_TOPIC_RECORDS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_topic_job_matches_sql(spark, sf_mid, name, sql):
    assert_matches(spark, getattr(T, name)(spark, sf_mid), sf_mid, sql)
