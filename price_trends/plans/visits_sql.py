"""Reference SQL (DuckDB dialect) for visits to the dashboard, over a view ``selections``."""

CHOICES_BY_VISIT_SQL = """
SELECT *, max(start) OVER (PARTITION BY session_id ORDER BY selected_at RANGE UNBOUNDED PRECEDING) AS debut
FROM (SELECT *, CASE WHEN coalesce(selected_at - lag(selected_at) OVER (PARTITION BY session_id ORDER BY selected_at) > INTERVAL 30 MINUTES, true)
                     THEN selected_at END AS start
      FROM (SELECT DISTINCT session_id, selected_at, code_dept, commune FROM selections) d) s
"""

SELECTION_VISITS_SQL = f"""
SELECT session_id, CAST(debut AS TIMESTAMP) AS debut, CAST(max(selected_at) AS TIMESTAMP) AS fin, count(*) AS n_choix,
       count(DISTINCT code_dept) AS n_departements,
       count(DISTINCT (code_dept, commune)) FILTER (code_dept IS NOT NULL AND commune IS NOT NULL) AS n_communes
FROM ({CHOICES_BY_VISIT_SQL}) c GROUP BY session_id, debut
"""

COMMUNES_CHOSEN_TOGETHER_SQL = f"""
WITH chosen AS (SELECT DISTINCT session_id, debut, code_dept, commune FROM ({CHOICES_BY_VISIT_SQL}) c
                WHERE code_dept IS NOT NULL AND commune IS NOT NULL),
total AS (SELECT count(*) AS visits FROM (SELECT DISTINCT session_id, debut FROM chosen) v),
single AS (SELECT code_dept, commune, count(*) AS n FROM chosen GROUP BY ALL),
pairs AS (SELECT a.code_dept, a.commune, b.code_dept AS code_dept_2, b.commune AS commune_2, count(*) AS n_visites
          FROM chosen a JOIN chosen b USING (session_id, debut)
          WHERE (a.code_dept, a.commune) != (b.code_dept, b.commune) GROUP BY ALL HAVING count(*) >= 2)
SELECT p.*, n_visites / visits AS support, n_visites / x.n AS confiance, n_visites / x.n / (y.n / visits) AS lift
FROM pairs p JOIN single x USING (code_dept, commune)
     JOIN single y ON y.code_dept = code_dept_2 AND y.commune = commune_2, total
"""

BY_JOB = {"selection_visits": SELECTION_VISITS_SQL, "communes_chosen_together": COMMUNES_CHOSEN_TOGETHER_SQL}
