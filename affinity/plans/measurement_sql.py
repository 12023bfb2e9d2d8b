"""Reference SQL of the measurement queries, for checking the DataFrame plans.

Standalone queries over the stored tables as views named after them, written
with plain joins per user, app and tier.
"""

from datetime import date, timedelta

from affinity.plans.campaign_sql import campaign_stages
from affinity.plans.neighbors_sql import with_scoring_stages

CONVERSION_ATTRIBUTION_SQL = """
WITH conversions AS (
  SELECT DISTINCT conversion_id, aid AS user_id, pkg AS item_id, conversion_ts FROM ad_conversions
),
ranked AS (
  SELECT v.*, c.click_id, c.click_ts,
         row_number() OVER (PARTITION BY v.conversion_id ORDER BY c.click_ts DESC, c.click_id DESC) AS pos
  FROM conversions v LEFT JOIN ad_clicks c
    ON c.aid = v.user_id AND c.pkg = v.item_id
   AND c.click_ts BETWEEN v.conversion_ts - INTERVAL 3 DAY AND v.conversion_ts
)
SELECT conversion_id, user_id, item_id, conversion_ts, click_id, click_ts FROM ranked WHERE pos = 1
"""

AUDIENCE_REACH_SQL = with_scoring_stages(
    """
SELECT o.offer_id, o.pkg, m.tier,
       count(DISTINCT m.user_id) AS members,
       count(DISTINCT i.aid) AS installers,
       count(DISTINCT CASE WHEN i.channel = 'ad' THEN i.aid END) AS ad_installers
FROM ad_offers o CROSS JOIN members m
LEFT JOIN window_installs i ON i.aid = m.user_id AND i.pkg = o.pkg
GROUP BY o.offer_id, o.pkg, m.tier
""",
    extra_stages=campaign_stages().strip()
    + """,
members AS (
  SELECT k.tier, a.user_id
  FROM (VALUES (20), (40), (100), (200)) k(tier)
  LEFT JOIN (
    SELECT 20 AS tier, user_id FROM audience_20 UNION ALL SELECT 40, user_id FROM audience_40
    UNION ALL SELECT 100, user_id FROM audience_100 UNION ALL SELECT 200, user_id FROM audience_200
  ) a ON a.tier = k.tier
),
window_installs AS (
  SELECT DISTINCT aid, pkg, channel FROM app_installs
  WHERE install_ts >= TIMESTAMP '2026-11-28 00:00:00' AND install_ts < TIMESTAMP '2026-12-01 00:00:00'
)
""",
)


def _ranking_before(day: str, columns: str) -> str:
    return with_scoring_stages(
        f"SELECT {columns} FROM neighbors", usage=f"SELECT * FROM main.app_runs WHERE dt < DATE '{day}'"
    )


NEIGHBOR_STABILITY_SQL = f"""
WITH before AS (SELECT DISTINCT item_id, neighbor_id FROM ({_ranking_before("2026-11-24", "*")}) WHERE rn <= 20),
after AS (SELECT DISTINCT item_id, neighbor_id FROM ({_ranking_before("2026-12-01", "*")}) WHERE rn <= 20)
SELECT b.item_id, count(*) AS neighbors_before, count(a.item_id) AS kept, count(a.item_id) / count(*)::DOUBLE AS share
FROM before b LEFT JOIN after a ON a.item_id = b.item_id AND a.neighbor_id = b.neighbor_id
GROUP BY b.item_id
"""

NEIGHBOR_BACKTEST_SQL = f"""
WITH ranking AS ({_ranking_before("2026-11-24", "*")}),
owned AS (
  SELECT DISTINCT aid, pkg FROM app_installs
  WHERE install_ts >= TIMESTAMP '2026-10-25 00:00:00' AND install_ts < TIMESTAMP '2026-11-24 00:00:00'
    AND aid IS NOT NULL AND pkg IS NOT NULL
),
fresh AS (
  SELECT DISTINCT aid, pkg FROM app_installs
  WHERE install_ts >= TIMESTAMP '2026-11-24 00:00:00' AND install_ts < TIMESTAMP '2026-12-01 00:00:00'
    AND aid IN (SELECT aid FROM owned) AND pkg IN (SELECT item_id FROM ranking)
  EXCEPT SELECT aid, pkg FROM owned
),
best AS (
  SELECT o.aid, r.neighbor_id AS pkg, min(r.rn) AS rn
  FROM owned o JOIN ranking r ON r.item_id = o.pkg
  WHERE r.rn <= 200
  GROUP BY o.aid, r.neighbor_id
),
suggested AS (SELECT b.* FROM best b ANTI JOIN owned o ON o.aid = b.aid AND o.pkg = b.pkg),
counts AS (
  SELECT k.tier,
         (SELECT count(*) FROM suggested s WHERE s.rn <= k.tier) AS suggested,
         (SELECT count(*) FROM fresh) AS new_installs,
         (SELECT count(*) FROM suggested s JOIN fresh f ON f.aid = s.aid AND f.pkg = s.pkg WHERE s.rn <= k.tier) AS hits
  FROM (VALUES (20), (40), (100), (200)) k(tier)
)
SELECT tier, suggested, new_installs, hits,
       hits / nullif(suggested, 0)::DOUBLE AS precision, hits / nullif(new_installs, 0)::DOUBLE AS recall
FROM counts
"""

GAME_RECOMMENDATIONS_SQL = with_scoring_stages(
    """
SELECT user_id, item_id, score, CAST(rn AS INTEGER) AS rn
FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 6) + 0.0 DESC, item_id) AS rn
  FROM (
    SELECT i.user_id, n.neighbor_id AS item_id, log10(sum(pow(10, n.score))) AS score
    FROM installed i JOIN neighbors n ON n.item_id = i.item_id
    WHERE n.rn <= 20 AND i.user_id IS NOT NULL
    GROUP BY i.user_id, n.neighbor_id
  ) c
  ANTI JOIN installed o ON o.user_id = c.user_id AND o.item_id = c.item_id
)
WHERE rn <= 20
""",
    extra_stages=campaign_stages(),
)

REPORT_HISTORY_SQL = "\nUNION ALL\n".join(
    "SELECT * FROM ("
    + with_scoring_stages(
        f"SELECT DATE '{day}' AS report_date, population, pkg, metric, rate FROM report",
        extra_stages=campaign_stages(day),
        usage=f"SELECT * FROM main.app_runs WHERE dt < DATE '{day}'",
    )
    + ")"
    for day in (date(2026, 12, 1) - timedelta(days=back) for back in range(5))
)

MATCHED_CAMPAIGN_LIFT_SQL = with_scoring_stages(
    """
SELECT item_id AS pkg,
       sum(mc) / sum(ms) AS ctr_audience,
       sum(ms * oc / os) / sum(ms) AS ctr_matched,
       (sum(mc) / sum(ms)) / nullif(sum(ms * oc / os) / sum(ms), 0) AS lift,
       sum(ms) / any_value(member_shows) AS coverage,
       sum(mr) / sum(ms) AS runs_audience, sum(orr) / sum(os) AS runs_others, sum(ms * orr / os) / sum(ms) AS runs_matched,
       sum(ma) / sum(ms) AS apps_audience, sum(oa) / sum(os) AS apps_others, sum(ms * oa / os) / sum(ms) AS apps_matched
FROM alike JOIN (SELECT item_id, sum(ms) AS member_shows FROM alike GROUP BY item_id) USING (item_id)
WHERE ms > 0 AND os > 0
GROUP BY item_id
""",
    extra_stages=campaign_stages().strip()
    + """,
seen AS (
  SELECT e.item_id, e.event_type, e.user_id IN (SELECT user_id FROM audience_200 WHERE user_id IS NOT NULL) AS member,
         coalesce(r.runs, 0) AS runs, coalesce(i.apps, 0) AS apps
  FROM events e
  LEFT JOIN (SELECT aid, count(*) AS runs FROM main.app_runs WHERE gp LIKE 'game\\_%' ESCAPE '\\' GROUP BY aid) r ON r.aid = e.user_id
  LEFT JOIN (SELECT user_id, count(*) AS apps FROM installed GROUP BY user_id) i ON i.user_id = e.user_id
  WHERE e.user_id IS NOT NULL AND e.event_type <> 'conversion' AND e.item_id IN (SELECT pkg FROM ad_offers)
),
alike AS (
  SELECT item_id,
         count(*) FILTER (event_type = 'show' AND member)::DOUBLE AS ms, count(*) FILTER (event_type = 'click' AND member)::DOUBLE AS mc,
         count(*) FILTER (event_type = 'show' AND NOT member)::DOUBLE AS os, count(*) FILTER (event_type = 'click' AND NOT member)::DOUBLE AS oc,
         coalesce(sum(runs) FILTER (event_type = 'show' AND member), 0)::DOUBLE AS mr,
         coalesce(sum(runs) FILTER (event_type = 'show' AND NOT member), 0)::DOUBLE AS orr,
         coalesce(sum(apps) FILTER (event_type = 'show' AND member), 0)::DOUBLE AS ma,
         coalesce(sum(apps) FILTER (event_type = 'show' AND NOT member), 0)::DOUBLE AS oa
  FROM seen
  GROUP BY item_id, CASE WHEN runs = 0 THEN -1 ELSE floor(log2(runs)) END, CASE WHEN apps = 0 THEN -1 ELSE floor(log2(apps)) END
)
""",
)

INSTALL_DELAY_SQL = """
WITH first AS (
  SELECT aid, pkg, min(click_ts) AS clicked FROM ad_clicks
  WHERE click_ts < TIMESTAMP '2026-12-01 00:00:00' AND aid IS NOT NULL AND pkg IN (SELECT pkg FROM ad_offers)
  GROUP BY aid, pkg
),
followed AS (
  SELECT f.pkg, f.clicked,
         (SELECT min(v.conversion_ts) FROM ad_conversions v
          WHERE v.aid = f.aid AND v.pkg = f.pkg AND v.conversion_ts >= f.clicked
            AND v.conversion_ts < TIMESTAMP '2026-12-01 00:00:00') AS installed
  FROM first f
),
spans AS (
  SELECT pkg, installed IS NOT NULL AS done,
         CAST(floor((epoch_us(coalesce(installed, TIMESTAMP '2026-12-01 00:00:00')) - epoch_us(clicked)) / 3600000000.0) AS INTEGER) AS hours
  FROM followed
),
risk AS (
  SELECT h.pkg, h.hours, (SELECT count(*) FROM spans s WHERE s.pkg = h.pkg AND s.hours >= h.hours) AS at_risk, h.installs
  FROM (SELECT pkg, hours, count(*) AS installs FROM spans WHERE done GROUP BY pkg, hours) h
)
SELECT r.pkg, r.hours, r.at_risk, r.installs,
       1 - (SELECT product(1 - e.installs / e.at_risk::DOUBLE) FROM risk e WHERE e.pkg = r.pkg AND e.hours <= r.hours) AS installed_share
FROM risk r
"""
