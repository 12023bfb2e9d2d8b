"""Reference SQL of the scoring queries, for checking the DataFrame plans.

Each constant is a standalone query over the stored tables as views named
after them (``app_runs``). It is written in portable SQL and forms pairs with
a numbered self-join instead of arrays, so it shares no formulation with the
plans it checks.
"""

_STAGES = """
game AS (
  SELECT aid AS user_id, pkgname AS item_id, uptime AS usage_time, gp AS category
  FROM app_runs
  WHERE starts_with(gp, 'game_')
),
activity AS (
  SELECT user_id, count(*) AS n FROM game GROUP BY user_id
),
eligible AS (
  SELECT g.user_id, g.item_id, g.usage_time
  FROM game g JOIN activity a ON g.user_id = a.user_id
  WHERE a.n BETWEEN 2 AND 49 AND g.item_id IS NOT NULL AND g.usage_time IS NOT NULL
),
popularity AS (
  SELECT g.item_id, count(*) AS popularity
  FROM game g LEFT JOIN activity a ON g.user_id = a.user_id
  WHERE g.user_id IS NULL OR a.n <= 50
  GROUP BY g.item_id
),
numbered AS (
  SELECT user_id, item_id, usage_time,
         count(*) OVER (PARTITION BY user_id) AS m,
         row_number() OVER (PARTITION BY user_id ORDER BY item_id, usage_time) AS pos
  FROM eligible
),
contributions AS (
  SELECT x.user_id, x.item_id AS item_a, y.item_id AS item_b,
         (1.0::DOUBLE / log10(1 + x.m)) * (1.0::DOUBLE / (1 + abs(x.usage_time - y.usage_time))) AS weight
  FROM numbered x JOIN numbered y ON x.user_id = y.user_id AND x.pos < y.pos
  {contribution_filter}
),
weights AS (
  SELECT item_a, item_b, sum(weight) AS weight FROM contributions GROUP BY item_a, item_b
),
scores AS (
  SELECT w.item_a, w.item_b, w.weight, pa.popularity AS pop_a, pb.popularity AS pop_b,
         log10(w.weight / sqrt(pa.popularity::DOUBLE * pb.popularity::DOUBLE)) AS score
  FROM weights w
  JOIN popularity pa ON pa.item_id = w.item_a
  JOIN popularity pb ON pb.item_id = w.item_b
),
edges AS (
  SELECT item_a AS item_id, item_b AS neighbor_id, score FROM scores
  UNION ALL
  SELECT item_b AS item_id, item_a AS neighbor_id, score FROM scores
),
neighbors AS (
  SELECT item_id, neighbor_id, score,
         CAST(row_number() OVER (
           PARTITION BY item_id ORDER BY round(score, 6) + 0.0 DESC, neighbor_id
         ) AS INTEGER) AS rn
  FROM edges
)
"""


def with_scoring_stages(
    select: str, extra_stages: str = "", self_pairs: bool = True, usage: str | None = None
) -> str:
    """``select`` over the scoring stages (``game`` .. ``neighbors``) and any extra stages.

    ``usage`` is a query whose rows take the place of ``app_runs``.
    """
    stages = _STAGES.format(contribution_filter="" if self_pairs else "WHERE x.item_id <> y.item_id").strip()
    if usage is not None:
        stages = f"app_runs AS ({usage.strip()}),\n{stages}"
    if extra_stages.strip():
        stages = f"{stages},\n{extra_stages.strip()}"
    return f"WITH {stages}\n{select.strip()}\n"


def _with(select: str, self_pairs: bool = True) -> str:
    return with_scoring_stages(select, self_pairs=self_pairs)


GAME_USAGE_SQL = _with("SELECT user_id, item_id, usage_time, category FROM game")

USER_ACTIVITY_SQL = _with("SELECT user_id, n FROM activity")

ELIGIBLE_USERS_SQL = _with(
    "SELECT user_id, n FROM activity WHERE user_id IS NOT NULL AND n BETWEEN 2 AND 49"
)

HEAVY_USERS_SQL = _with("SELECT user_id, n FROM activity WHERE user_id IS NOT NULL AND n > 50")

ELIGIBLE_USAGE_SQL = _with("SELECT user_id, item_id, usage_time FROM eligible")

ITEM_POPULARITY_SQL = _with("SELECT item_id, popularity FROM popularity")

PAIR_CONTRIBUTIONS_SQL = _with("SELECT user_id, item_a, item_b, weight FROM contributions")

PAIR_VOLUME_SQL = _with(
    "SELECT CAST(count(*) AS BIGINT) AS pair_occurrences FROM contributions"
)

PAIR_WEIGHTS_SQL = _with("SELECT item_a, item_b, weight FROM weights")

PAIR_SCORES_SQL = _with("SELECT item_a, item_b, weight, pop_a, pop_b, score FROM scores")

SYMMETRIC_SCORES_SQL = _with("SELECT item_id, neighbor_id, score FROM edges")

ITEM_NEIGHBORS_SQL = _with("SELECT item_id, neighbor_id, score, rn FROM neighbors")


def top_neighbors_sql(k: int) -> str:
    """Reference SQL of the ranked neighbours cut at rank ``k``."""
    return _with(f"SELECT item_id, neighbor_id, score, rn FROM neighbors WHERE rn <= {int(k)}")


ITEM_NEIGHBORS_TOP20_SQL = top_neighbors_sql(20)
ITEM_NEIGHBORS_TOP40_SQL = top_neighbors_sql(40)
ITEM_NEIGHBORS_TOP100_SQL = top_neighbors_sql(100)
ITEM_NEIGHBORS_TOP200_SQL = top_neighbors_sql(200)

ITEM_NEIGHBORS_NO_SELF_PAIRS_SQL = _with(
    "SELECT item_id, neighbor_id, score, rn FROM neighbors", self_pairs=False
)

READABLE_TIME_NEIGHBORS_SQL = with_scoring_stages(
    "SELECT item_id, neighbor_id, score, rn FROM neighbors",
    usage="""
SELECT aid, pkgname, gp, TRY_CAST(uptime AS BIGINT) AS uptime FROM app_runs_text
WHERE uptime IS NULL OR (regexp_full_match(uptime, '[+-]?[0-9]+') AND TRY_CAST(uptime AS BIGINT) IS NOT NULL)
""",
)

USAGE_SCHEMA_CHECK_SQL = """
WITH required(name, role) AS (
  VALUES ('aid', 'text'), ('pkgname', 'text'), ('gp', 'text'), ('uptime', 'time')
),
found AS (
  SELECT column_name,
         CASE data_type
           WHEN 'VARCHAR' THEN 'string'
           WHEN 'BIGINT' THEN 'bigint'
           WHEN 'INTEGER' THEN 'int'
           WHEN 'SMALLINT' THEN 'smallint'
           WHEN 'TINYINT' THEN 'tinyint'
           WHEN 'DOUBLE' THEN 'double'
           WHEN 'FLOAT' THEN 'float'
           WHEN 'BOOLEAN' THEN 'boolean'
           WHEN 'DATE' THEN 'date'
           WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
           ELSE lower(data_type)
         END AS found_type
  FROM information_schema.columns
  WHERE table_name = 'app_runs'
)
SELECT r.name AS "column", f.found_type,
       coalesce(CASE r.role
                  WHEN 'text' THEN f.found_type = 'string'
                  ELSE f.found_type IN ('tinyint', 'smallint', 'int', 'bigint', 'string')
                END, false) AS ok
FROM required r LEFT JOIN found f ON f.column_name = r.name
"""
