"""Word-count and queue reports against independent DuckDB SQL at sf0.01."""

import pytest

from logtally.plans import words as W
from logtally.plans import words_sql as S
from tests.oracle import assert_matches, duck, spark_rows

CASES = [
    ("tokenize", S.TOKENS_SQL),
    ("socket_word_count", S.SOCKET_WORD_COUNT_SQL),
    ("blacklist_word_count", S.BLACKLIST_WORD_COUNT_SQL),
    ("running_word_totals", S.RUNNING_WORD_TOTALS_SQL),
    ("top_words", S.TOP_WORDS_SQL),
    ("running_total_per_record", S.RUNNING_TOTAL_PER_RECORD_SQL),
    ("windowed_word_count", S.WINDOWED_WORD_COUNT_SQL),
    ("sliding_word_count", S.SLIDING_WORD_COUNT_SQL),
    ("queue_number_count", S.QUEUE_NUMBER_COUNT_SQL),
    ("queue_slice_count", S.QUEUE_SLICE_COUNT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_word_report_matches_sql(spark, sf_mid, name, sql):
    assert_matches(spark, getattr(W, name)(spark, sf_mid), sf_mid, sql)


def test_batch_preview_rows_belong_to_their_batch(spark, sf_mid):
    counts = {(r[0], r[1]): r[2] for r in spark_rows(W.socket_word_count(spark, sf_mid))}
    per_batch = {}
    for b, _w in counts:
        per_batch[b] = per_batch.get(b, 0) + 1
    shown = spark_rows(W.batch_preview(spark, sf_mid))
    seen = {}
    for b, w, c in shown:
        assert counts[(b, w)] == c
        seen[b] = seen.get(b, 0) + 1
    assert len(set((b, w) for b, w, _ in shown)) == len(shown)
    assert seen == {b: min(10, n) for b, n in per_batch.items()}


def test_heavy_hitters_bounds(spark, sf_mid):
    _, exact = duck(sf_mid, S.RUNNING_WORD_TOTALS_SQL)
    n = sum(t for _, t in exact)
    truth = dict(exact)
    got = {r["word"]: r["est_total"] for r in W.word_heavy_hitters_approx(spark, sf_mid).collect()}
    for w, t in truth.items():
        if t >= 0.01 * n:
            assert w in got, w
        if t < 0.009 * n:
            assert w not in got, w
    for w, e in got.items():
        assert abs(e - truth[w]) <= 0.001 * n
