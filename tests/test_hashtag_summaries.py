"""Shares of hashtags from daily summaries against exact ones."""

import pytest
from conftest import duckdb_rows

from agora.operators import hashtag_summaries
from agora.sources import read_table

EXACT_SHARES = """
WITH firsts AS (SELECT DISTINCT ON (post_id) * FROM posts ORDER BY post_id, received_at),
spans AS (
  SELECT post_id, coalesce(full_text, text) AS text, created_at AT TIME ZONE 'UTC' >= TIMESTAMP '{later}' AS is_later
  FROM firsts WHERE created_at AT TIME ZONE 'UTC' >= TIMESTAMP '{start}' AND created_at AT TIME ZONE 'UTC' < TIMESTAMP '{end}'
),
tags AS (SELECT DISTINCT post_id, is_later, lower(tag) AS tag FROM spans, unnest(regexp_extract_all(text, '#[A-Za-z0-9_]+')) AS t(tag))
SELECT tag, coalesce(count(*) FILTER (NOT is_later) / nullif((SELECT count(*) FROM spans WHERE NOT is_later), 0), 0),
       coalesce(count(*) FILTER (is_later) / nullif((SELECT count(*) FROM spans WHERE is_later), 0), 0)
FROM tags GROUP BY tag
"""


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_shares_are_close_and_complete(spark, request, which, scratch):
    data_dir = request.getfixturevalue(which)
    hashtag_summaries.write_daily_summaries(read_table(spark, data_dir, "posts"), f"{scratch}/days")
    spans = [("2023-03-01", "2023-03-07", "2023-03-08", "2023-03-14", "2023-03-15"), ("2020-01-01", "2023-02-28", "2023-03-01", "2023-03-02", "2023-03-03")]
    for start, last, later, end, after in spans:
        found = {r.tag: r for r in hashtag_summaries.rising_hashtags(spark, f"{scratch}/days", (start, last), (later, end)).collect()}
        exact = {r[0]: r[1:] for r in duckdb_rows(EXACT_SHARES.format(start=start, later=later, end=after), data_dir)}
        assert {t for t, (_, share) in exact.items() if share >= 0.01} <= set(found)
        assert found and all(exact[t][1] >= 0.005 for t in found)
        for tag, row in found.items():
            assert abs(row.earlier_share - exact[tag][0]) <= 0.005 and abs(row.later_share - exact[tag][1]) <= 0.005
            assert row.rise == row.later_share - row.earlier_share
