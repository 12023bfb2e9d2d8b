"""Reference SQL of the campaign queries, for checking the DataFrame plans.

Standalone queries over the stored tables as views named after them, with
the report date 2026-12-01 00:00:00: ad events from 2026-11-28 and installs
from 2026-11-01, both up to just before the report date. Audiences are
written as one join per tier, the way the report notes state them, not
through the single best-rank pass the plans use.
"""

from datetime import date, timedelta

from affinity.plans.neighbors_sql import with_scoring_stages

_CAMPAIGN_STAGES = """
events AS (
  SELECT DISTINCT 'show' AS event_type, show_id AS event_id, aid AS user_id, pkg AS item_id, show_ts AS event_ts
  FROM ad_shows
  WHERE show_ts >= TIMESTAMP '{ads_from}' AND show_ts < TIMESTAMP '{as_of}'
  UNION ALL
  SELECT DISTINCT 'click', click_id, aid, pkg, click_ts
  FROM ad_clicks
  WHERE click_ts >= TIMESTAMP '{ads_from}' AND click_ts < TIMESTAMP '{as_of}'
  UNION ALL
  SELECT DISTINCT 'conversion', conversion_id, aid, pkg, conversion_ts
  FROM ad_conversions
  WHERE conversion_ts >= TIMESTAMP '{ads_from}' AND conversion_ts < TIMESTAMP '{as_of}'
),
installed AS (
  SELECT DISTINCT aid AS user_id, pkg AS item_id
  FROM app_installs
  WHERE install_ts >= TIMESTAMP '{installs_from}' AND install_ts < TIMESTAMP '{as_of}'
    AND pkg IS NOT NULL
),
audience_20 AS (
  SELECT DISTINCT i.user_id FROM installed i JOIN neighbors n ON i.item_id = n.neighbor_id
  WHERE n.rn <= 20 AND n.item_id IN (SELECT pkg FROM ad_offers)
),
audience_40 AS (
  SELECT DISTINCT i.user_id FROM installed i JOIN neighbors n ON i.item_id = n.neighbor_id
  WHERE n.rn <= 40 AND n.item_id IN (SELECT pkg FROM ad_offers)
),
audience_100 AS (
  SELECT DISTINCT i.user_id FROM installed i JOIN neighbors n ON i.item_id = n.neighbor_id
  WHERE n.rn <= 100 AND n.item_id IN (SELECT pkg FROM ad_offers)
),
audience_200 AS (
  SELECT DISTINCT i.user_id FROM installed i JOIN neighbors n ON i.item_id = n.neighbor_id
  WHERE n.rn <= 200 AND n.item_id IN (SELECT pkg FROM ad_offers)
),
populations AS (
  SELECT 'all' AS population, event_type, item_id, user_id FROM events
  UNION ALL
  SELECT '20', e.event_type, e.item_id, e.user_id FROM events e
  WHERE e.user_id IN (SELECT user_id FROM audience_20 WHERE user_id IS NOT NULL)
  UNION ALL
  SELECT '40', e.event_type, e.item_id, e.user_id FROM events e
  WHERE e.user_id IN (SELECT user_id FROM audience_40 WHERE user_id IS NOT NULL)
  UNION ALL
  SELECT '100', e.event_type, e.item_id, e.user_id FROM events e
  WHERE e.user_id IN (SELECT user_id FROM audience_100 WHERE user_id IS NOT NULL)
  UNION ALL
  SELECT '200', e.event_type, e.item_id, e.user_id FROM events e
  WHERE e.user_id IN (SELECT user_id FROM audience_200 WHERE user_id IS NOT NULL)
),
counts AS (
  SELECT population, event_type, item_id, count(*) AS events
  FROM populations WHERE item_id IS NOT NULL
  GROUP BY population, event_type, item_id
),
item_rates AS (
  SELECT c.population, c.item_id, 'ctr' AS metric, c.events::DOUBLE / s.events AS rate
  FROM counts c JOIN counts s
    ON s.population = c.population AND s.item_id = c.item_id AND s.event_type = 'show'
  WHERE c.event_type = 'click'
  UNION ALL
  SELECT v.population, v.item_id, 'cvr', v.events::DOUBLE / c.events
  FROM counts v JOIN counts c
    ON c.population = v.population AND c.item_id = v.item_id AND c.event_type = 'click'
  WHERE v.event_type = 'conversion'
),
report AS (
  SELECT r.population, o.pkg, r.metric, r.rate
  FROM ad_offers o JOIN item_rates r ON r.item_id = o.pkg
)
"""


def campaign_stages(as_of: date = date(2026, 12, 1)) -> str:
    """The stages ``events`` .. ``report`` of one report date."""
    return _CAMPAIGN_STAGES.format(
        as_of=as_of, ads_from=as_of - timedelta(days=3), installs_from=as_of - timedelta(days=30)
    )


def _with(select: str) -> str:
    return with_scoring_stages(select, extra_stages=campaign_stages())


LOOKBACK_AD_EVENTS_SQL = _with("SELECT event_type, event_id, user_id, item_id, event_ts FROM events")

MERGED_INSTALLS_SQL = _with("SELECT user_id, item_id FROM installed")

IMPRESSION_COUNTS_SQL = _with(
    "SELECT item_id, events AS impressions FROM counts WHERE population = 'all' AND event_type = 'show'"
)

CLICK_COUNTS_SQL = _with(
    "SELECT item_id, events AS clicks FROM counts WHERE population = 'all' AND event_type = 'click'"
)

CONVERSION_COUNTS_SQL = _with(
    "SELECT item_id, events AS conversions FROM counts WHERE population = 'all' AND event_type = 'conversion'"
)

OFFER_CTR_SQL = _with("SELECT pkg, rate AS ctr FROM report WHERE population = 'all' AND metric = 'ctr'")

OFFER_CVR_SQL = _with("SELECT pkg, rate AS cvr FROM report WHERE population = 'all' AND metric = 'cvr'")

OFFER_NEIGHBORS_SQL = _with(
    "SELECT o.pkg, n.neighbor_id, n.score, n.rn FROM ad_offers o JOIN neighbors n ON n.item_id = o.pkg"
)

AUDIENCE_20_SQL = _with("SELECT user_id FROM audience_20")
AUDIENCE_40_SQL = _with("SELECT user_id FROM audience_40")
AUDIENCE_100_SQL = _with("SELECT user_id FROM audience_100")
AUDIENCE_200_SQL = _with("SELECT user_id FROM audience_200")

AUDIENCE_TIERS_SQL = _with(
    """
SELECT user_id, CAST(CASE
         WHEN user_id IN (SELECT user_id FROM audience_20) OR (user_id IS NULL AND EXISTS (SELECT 1 FROM audience_20 WHERE user_id IS NULL)) THEN 20
         WHEN user_id IN (SELECT user_id FROM audience_40) OR (user_id IS NULL AND EXISTS (SELECT 1 FROM audience_40 WHERE user_id IS NULL)) THEN 40
         WHEN user_id IN (SELECT user_id FROM audience_100) OR (user_id IS NULL AND EXISTS (SELECT 1 FROM audience_100 WHERE user_id IS NULL)) THEN 100
         ELSE 200 END AS INTEGER) AS tier
FROM audience_200
"""
)

AUDIENCE_SIZES_SQL = _with(
    """
SELECT 20 AS tier, CAST(count(user_id) AS BIGINT) AS users FROM audience_20
UNION ALL SELECT 40, CAST(count(user_id) AS BIGINT) FROM audience_40
UNION ALL SELECT 100, CAST(count(user_id) AS BIGINT) FROM audience_100
UNION ALL SELECT 200, CAST(count(user_id) AS BIGINT) FROM audience_200
"""
)

AUDIENCE_EVENTS_SQL = _with(
    """
SELECT event_type, event_id, user_id, item_id, event_ts FROM events
WHERE user_id IN (SELECT user_id FROM audience_200 WHERE user_id IS NOT NULL)
"""
)

AUDIENCE_CTR_SQL = _with("SELECT pkg, rate AS ctr FROM report WHERE population = '200' AND metric = 'ctr'")

AUDIENCE_CVR_SQL = _with("SELECT pkg, rate AS cvr FROM report WHERE population = '200' AND metric = 'cvr'")

TIER_REPORT_SQL = _with("SELECT population, pkg, metric, rate FROM report")

CAMPAIGN_REPORT_SQL = _with(
    "SELECT population, pkg, metric, rate FROM report WHERE population IN ('all', '200')"
)

CAMPAIGN_LIFT_SQL = _with(
    """
SELECT o.pkg, ca.rate AS ctr_all, ct.rate AS ctr_audience, ct.rate / ca.rate AS ctr_lift,
       va.rate AS cvr_all, vt.rate AS cvr_audience, vt.rate / va.rate AS cvr_lift
FROM ad_offers o
JOIN item_rates ca ON ca.item_id = o.pkg AND ca.population = 'all' AND ca.metric = 'ctr'
LEFT JOIN item_rates ct ON ct.item_id = o.pkg AND ct.population = '200' AND ct.metric = 'ctr'
LEFT JOIN item_rates va ON va.item_id = o.pkg AND va.population = 'all' AND va.metric = 'cvr'
LEFT JOIN item_rates vt ON vt.item_id = o.pkg AND vt.population = '200' AND vt.metric = 'cvr'
"""
)

INSTALL_HISTORY_MERGE_SQL = _with(
    """
SELECT aid AS user_id, pkg AS item_id, max(install_ts) AS last_install_ts
FROM app_installs
WHERE install_ts >= TIMESTAMP '2026-11-01 00:00:00' AND install_ts < TIMESTAMP '2026-12-01 00:00:00'
  AND pkg IS NOT NULL
GROUP BY aid, pkg
"""
)

AUDIENCE_TABLES_SQL = _with(
    """
SELECT CAST(20 AS INTEGER) AS tier, user_id FROM audience_20
UNION ALL SELECT 40, user_id FROM audience_40
UNION ALL SELECT 100, user_id FROM audience_100
UNION ALL SELECT 200, user_id FROM audience_200
"""
)
