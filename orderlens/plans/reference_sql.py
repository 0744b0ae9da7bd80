"""Reference SQL in DuckDB's dialect, restating the normalized tables independently.

Each query's reference SQL (kept beside its plan) is built from these named common table
expressions over the raw tables, registered as views under their own names. The SQL is a
second, independent statement of the rules, used to test the DataFrame plans.
"""

from __future__ import annotations

# The default reference clock, 2023-04-01 00:00:00 UTC, in epoch microseconds.
AS_OF_US = 1_680_307_200_000_000

_INSTANT = """try_cast(CASE
    WHEN regexp_matches(trim({c}), '[+-][0-9][0-9]:[0-9][0-9]$') THEN trim({c})
    WHEN ends_with(trim({c}), 'Z') THEN rtrim(trim({c}), 'Z') || '+00:00'
    ELSE trim({c}) || '+00:00' END AS TIMESTAMPTZ)"""

CTES = {
    "acc": """acc AS (
  SELECT * FROM order_lines
  WHERE user_id IS NOT NULL AND menu_id IS NOT NULL AND sales_id IS NOT NULL)""",
    "users": f"""users AS (
  SELECT f.user_id, f.created AS user_created_at, t.tier_level AS user_tier_level,
         t.tier_rank, f.user_gender, {AS_OF_US} - epoch_us(f.created) AS tenure_us
  FROM (
    SELECT user_id, user_tier_level, user_gender,
      CASE WHEN regexp_full_match(trim(user_created_at), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
           THEN try_cast(trim(user_created_at) || ' 00:00:00+00:00' AS TIMESTAMPTZ)
           WHEN regexp_full_match(trim(user_created_at), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
           THEN try_cast(trim(user_created_at) || '+00:00' AS TIMESTAMPTZ) END AS created
    FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY row_order) AS rn FROM acc)
    WHERE rn = 1) f
  LEFT JOIN tier_levels t ON f.user_tier_level = t.tier_level)""",
    "items": """items AS (
  SELECT f.menu_id, f.concept, f.brand, f.menu_category, d.label AS menu_category_detail,
         replace(replace(regexp_replace(lower(f.menu_name), '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g'), '"', ''), '''', '') AS menu_name
  FROM (SELECT *, row_number() OVER (PARTITION BY menu_id ORDER BY row_order) AS rn FROM acc) f
  LEFT JOIN detail_map d ON f.menu_category_detail = d.raw_label
  WHERE f.rn = 1
    AND NOT EXISTS (SELECT 1 FROM exclusions e WHERE e.column_name = 'menu_category_detail' AND e.label = f.menu_category_detail)
    AND NOT EXISTS (SELECT 1 FROM exclusions e WHERE e.column_name = 'menu_category' AND e.label = f.menu_category))""",
    "sales": f"""sales AS (
  SELECT sales_id, CAST(trx_date AS DATE) AS trx_date,
         {_INSTANT.format(c='trx_date_detail')} AS trx_utc,
         CAST(year(CAST(trx_date AS DATE)) AS INTEGER) AS trx_year,
         CAST(month(CAST(trx_date AS DATE)) AS INTEGER) AS trx_month,
         CAST(day(CAST(trx_date AS DATE)) AS INTEGER) AS trx_day,
         CAST(isodow(CAST(trx_date AS DATE)) - 1 AS INTEGER) AS trx_dayofweek,
         CAST(substr(trim(trx_date_detail), 12, 2) AS INTEGER) AS trx_hour,
         split_part(outlet, ', ', 1) AS outlet,
         CASE WHEN strpos(outlet, ', ') > 0 THEN split_part(outlet, ', ', 2) END AS mall,
         district, city
  FROM (SELECT *, row_number() OVER (PARTITION BY sales_id ORDER BY row_order) AS rn FROM acc)
  WHERE rn = 1)""",
    "bills": """bills AS (
  SELECT DISTINCT l.user_id, l.sales_id, s.trx_utc FROM acc l JOIN sales s USING (sales_id))""",
    "gaps": """gaps AS (
  SELECT user_id, sales_id, trx_utc,
         epoch_us(trx_utc) - epoch_us(lag(trx_utc) OVER (PARTITION BY user_id ORDER BY trx_utc, sales_id)) AS gap_us
  FROM bills)""",
    "cadence": """cadence AS (
  SELECT o.*, c.cohort_interval_us, coalesce(o.own_interval_us, c.cohort_interval_us) AS avg_interval_us
  FROM (
    SELECT u.user_id, u.user_tier_level, u.user_gender, u.tenure_us, count(g.sales_id) AS n_bills,
           CAST(sum(g.gap_us) // count(g.gap_us) AS BIGINT) AS own_interval_us
    FROM users u JOIN gaps g USING (user_id)
    WHERE u.user_tier_level IS NOT NULL AND u.user_gender IS NOT NULL
    GROUP BY 1, 2, 3, 4) o
  LEFT JOIN (
    SELECT user_tier_level, user_gender, CAST(sum(own) // count(own) AS BIGINT) AS cohort_interval_us
    FROM (SELECT u.user_id, u.user_tier_level, u.user_gender, sum(g.gap_us) // count(g.gap_us) AS own
          FROM users u JOIN gaps g USING (user_id)
          WHERE u.user_tier_level IS NOT NULL AND u.user_gender IS NOT NULL GROUP BY 1, 2, 3)
    GROUP BY 1, 2) c
  ON o.user_tier_level = c.user_tier_level AND o.user_gender = c.user_gender)""",
    "pairs": f"""pairs AS (
  SELECT l.user_id, l.menu_id, CAST(sum(l.quantity) AS BIGINT) AS total_quantity, count(*) AS n_lines,
         max(s.trx_utc) AS last_utc, {AS_OF_US} - epoch_us(max(s.trx_utc)) AS recency_us
  FROM acc l JOIN sales s USING (sales_id) GROUP BY 1, 2)""",
    "ratings": """ratings AS (
  SELECT p.user_id, p.menu_id,
         CASE WHEN p.total_quantity IS NULL THEN NULL
              WHEN coalesce(p.recency_us < c.avg_interval_us, false) OR p.total_quantity > 1 THEN p.total_quantity
              ELSE -p.total_quantity END AS rating
  FROM pairs p JOIN cadence c USING (user_id))""",
}

_ORDER = ["acc", "users", "items", "sales", "bills", "gaps", "cadence", "pairs", "ratings"]
_NEEDS = {
    "users": ["acc"],
    "items": ["acc"],
    "sales": ["acc"],
    "bills": ["acc", "sales"],
    "gaps": ["bills"],
    "cadence": ["users", "gaps"],
    "pairs": ["acc", "sales"],
    "ratings": ["pairs", "cadence"],
}


def with_tables(names: list[str], body: str) -> str:
    """Prefix ``body`` with the named common table expressions and those they depend on."""
    wanted: set[str] = set()

    def add(n: str) -> None:
        if n in wanted:
            return
        wanted.add(n)
        for d in _NEEDS.get(n, []):
            add(d)

    for n in names:
        add(n)
    ctes = ",\n".join(CTES[n] for n in _ORDER if n in wanted)
    return f"WITH {ctes}\n{body}"

# The sale instant of one line, read from its own local time text.
INSTANT_SQL = _INSTANT.format(c="trx_date_detail")
