"""Click chances rank clicked impressions first and don't look ahead."""

import os

import pytest

from adstar.plans.clicks import click_prediction
from adstar.plans.enrichment import CLICK_ATTRIBUTION_SQL
from tests.compare import duckdb_result

SHOWN = f"""
WITH i AS (SELECT event_id, user_sk, banner_sk, event_timestamp AS shown_at, CAST(event_timestamp AS DATE) AS day FROM wh_events
  WHERE event_name = 'impression' AND user_sk IS NOT NULL AND banner_sk IS NOT NULL AND event_timestamp IS NOT NULL)
SELECT event_id, user_sk, banner_sk, shown_at, EXISTS (SELECT 1 FROM ({CLICK_ATTRIBUTION_SQL}) c
  WHERE c.user_sk = i.user_sk AND c.banner_sk = i.banner_sk AND c.impression_at = i.shown_at) AS clicked
FROM i WHERE day IN (SELECT DISTINCT day FROM i ORDER BY day DESC LIMIT 14)
"""


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_clicked_impressions_get_higher_chances(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    rows = click_prediction(spark, tables).collect()
    assert sorted(map(str, (tuple(r)[:5] for r in rows))) == sorted(map(str, duckdb_result(tables, SHOWN)[1]))
    assert all(0 <= r.click_chance <= 1 for r in rows)
    hits, misses = ([r.click_chance for r in rows if r.clicked == c] for c in (True, False))
    if len(hits) >= 50:
        better = sum((h > m) + (h == m) / 2 for h in hits for m in misses)
        assert better / len(hits) / len(misses) > 0.8
