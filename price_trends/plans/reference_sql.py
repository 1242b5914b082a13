"""Reference SQL (DuckDB dialect) stating what the table jobs of
``price_trends.plans.jobs`` return, over views named ``mutations``,
``tendances`` and ``selections``.  Tests compare each job with its statement.

The statements are written for plain correctness, not speed: exact medians by
row numbering, pivots by conditional averages.  Prices are rounded through
DECIMAL so that half-up rounding matches Spark's on doubles.
"""

from __future__ import annotations

# Lines of selected files: directly in the folder, ending in .txt, neither
# hidden nor temporary.
SELECTED_LINES_SQL = """
SELECT * FROM mutations
WHERE position('/' IN source_file) = 0
  AND suffix(source_file, '.txt')
  AND NOT starts_with(source_file, '.')
  AND NOT starts_with(source_file, '_')
"""


def decimal_sql(col: str) -> str:
    dotted = f"replace({col}, ',', '.')"
    return (f"CASE WHEN regexp_full_match({dotted}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
            f"THEN TRY_CAST({dotted} AS DOUBLE) END")


DATE_SQL = ("CASE WHEN regexp_full_match(date_mutation, '[0-9]{2}/[0-9]{2}/[0-9]{4}') "
         "THEN CAST(try_strptime(date_mutation, '%d/%m/%Y') AS DATE) END")

def clean_sql(extra: str = "") -> str:
    return f"""
SELECT source_file, code_departement, upper(trim(commune, ' ')) AS commune,
       nature_mutation, type_local,
       {decimal_sql('valeur_fonciere')} AS valeur_fonciere,
       {decimal_sql('surface_reelle_bati')} AS surface_bati,
       {DATE_SQL} AS date_mutation,
       CAST(year({DATE_SQL}) AS INTEGER) AS annee{extra}
FROM ({SELECTED_LINES_SQL}) l
"""


CLEAN_TRANSACTIONS_SQL = clean_sql()

# Each rule of a clean line, null-safe, in order.
_RULES = {
    "nature": "coalesce(nature_mutation = 'Vente', false)",
    "type_local": "coalesce(type_local IN ('Maison', 'Appartement'), false)",
    "surface": "coalesce(surface_bati > 15, false)",
    "value": "coalesce(valeur_fonciere > 20000, false)",
    "date": "annee IS NOT NULL",
    "price_band": "coalesce(valeur_fonciere / surface_bati > 500 AND valeur_fonciere / surface_bati < 20000, false)",
}

def eligible_sql(clean: str) -> str:
    return f"""
SELECT *, valeur_fonciere / surface_bati AS prix_m2
FROM ({clean}) c
WHERE {' AND '.join(_RULES.values())}
"""


ELIGIBLE_SALES_SQL = eligible_sql(CLEAN_TRANSACTIONS_SQL)
# Eligible sales with the municipality code kept, as the trend jobs read them.
_SALES_SQL = eligible_sql(clean_sql(", code_commune"))


def _round2(expr: str) -> str:
    return f"CAST(round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE)"


def _trends(keys: str) -> str:
    """Exact medians by row numbering over the eligible sales, per ``keys``."""
    return f"""
SELECT {keys}, {_round2('max(CASE WHEN r = (n - 1) // 2 THEN prix_m2 END) * 0.5 + max(CASE WHEN r = n // 2 THEN prix_m2 END) * 0.5')} AS prix_median,
       CAST(max(n) AS BIGINT) AS nb_ventes
FROM (
  SELECT {keys}, prix_m2,
         row_number() OVER (PARTITION BY {keys} ORDER BY prix_m2) - 1 AS r,
         count(*) OVER (PARTITION BY {keys}) AS n
  FROM (SELECT source_file, code_departement AS code_dept, code_commune, commune, annee,
               CAST(month(date_mutation) AS INTEGER) AS mois, type_local, prix_m2
        FROM ({_SALES_SQL}) e) s
) ranked
GROUP BY {keys}
"""


YEARLY_TRENDS_SQL = _trends("code_dept, commune, annee")
YEARLY_TRENDS_PER_FILE_SQL = _trends("source_file, code_dept, commune, annee")
DEPARTMENT_YEARLY_TRENDS_SQL = _trends("code_dept, annee")
YEARLY_TRENDS_BY_PROPERTY_TYPE_SQL = _trends("code_dept, commune, annee, type_local")
MONTHLY_DEPARTMENT_TRENDS_SQL = _trends("code_dept, annee, mois")

PRICE_PER_M2_DECILES_SQL = f"""
WITH s AS (
  SELECT code_departement AS code_dept, annee, prix_m2,
         row_number() OVER (PARTITION BY code_departement, annee ORDER BY prix_m2) - 1 AS r,
         count(*) OVER (PARTITION BY code_departement, annee) AS n
  FROM ({_SALES_SQL}) e),
d AS (SELECT CAST(i AS INTEGER) AS decile, CAST(i AS DOUBLE) / 10 AS p FROM range(1, 10) t(i)),
t AS (
  SELECT s.code_dept, s.annee, d.decile, max(s.n) AS n, d.p,
         max(CASE WHEN s.r = floor(d.p * (s.n - 1)) THEN s.prix_m2 END) AS a,
         max(CASE WHEN s.r = ceil(d.p * (s.n - 1)) THEN s.prix_m2 END) AS b,
         max(d.p * (s.n - 1) - floor(d.p * (s.n - 1))) AS w
  FROM s CROSS JOIN d
  GROUP BY s.code_dept, s.annee, d.decile, d.p)
SELECT code_dept, annee, decile,
       {_round2('CASE WHEN a = b THEN a ELSE a * (1 - w) + b * w END')} AS prix_m2,
       CAST(n AS BIGINT) AS nb_ventes
FROM t
"""

YEARLY_TRENDS_BY_COMMUNE_CODE_SQL = f"""
WITH t AS ({_trends("code_dept, code_commune, annee")}),
spelling AS (
  SELECT code_dept, code_commune, annee, commune FROM (
    SELECT code_departement AS code_dept, code_commune, annee, commune,
           row_number() OVER (PARTITION BY code_departement, code_commune, annee
                              ORDER BY count(*) DESC, commune ASC NULLS LAST) AS r
    FROM ({_SALES_SQL}) e GROUP BY code_departement, code_commune, annee, commune) x
  WHERE r = 1)
SELECT t.code_dept, t.code_commune, t.annee, s.commune, t.prix_median, t.nb_ventes
FROM t JOIN spelling s
  ON t.code_dept IS NOT DISTINCT FROM s.code_dept AND t.code_commune IS NOT DISTINCT FROM s.code_commune
 AND t.annee = s.annee
"""

SOURCE_FILES_SQL = """
SELECT source_file,
       position('/' IN source_file) = 0 AND suffix(source_file, '.txt')
         AND NOT starts_with(source_file, '.') AND NOT starts_with(source_file, '_') AS selected,
       CAST(count(*) AS BIGINT) AS n_lines
FROM mutations GROUP BY source_file
"""

READ_TRANSACTIONS_SQL = SELECTED_LINES_SQL

_steps = ["read"] + list(_RULES)
_cumulative = []
_conds: list[str] = []
for _i, _name in enumerate(_steps, start=1):
    if _name != "read":
        _conds.append(_RULES[_name])
    _pred = " AND ".join(_conds) if _conds else "true"
    _cumulative.append(f"SELECT {_i} AS step_no, '{_name}' AS step, "
                       f"CAST(count(*) FILTER (WHERE {_pred}) AS BIGINT) AS rows_left FROM c")
FILTER_FUNNEL_SQL = (f"WITH c AS ({CLEAN_TRANSACTIONS_SQL}) "
                     + " UNION ALL ".join(_cumulative))

_reason = "CASE " + " ".join(f"WHEN NOT ({cond}) THEN '{name}'" for name, cond in list(_RULES.items())[:-1]) + (
    " WHEN valeur_fonciere / surface_bati <= 500 THEN 'price_low'"
    " WHEN valeur_fonciere / surface_bati >= 20000 THEN 'price_high' END")
REJECTED_LINES_SQL = f"""
SELECT source_file, raw_date AS date_mutation, nature_mutation, raw_value AS valeur_fonciere,
       raw_commune AS commune, code_departement, type_local, raw_surface AS surface_reelle_bati, reason
FROM (
  SELECT *, {_reason} AS reason FROM (
    SELECT source_file, code_departement, nature_mutation, type_local,
           date_mutation AS raw_date, valeur_fonciere AS raw_value, commune AS raw_commune,
           surface_reelle_bati AS raw_surface,
           {decimal_sql('valeur_fonciere')} AS valeur_fonciere,
           {decimal_sql('surface_reelle_bati')} AS surface_bati,
           CAST(year({DATE_SQL}) AS INTEGER) AS annee
    FROM ({SELECTED_LINES_SQL}) l) t) r
WHERE reason IS NOT NULL
"""

PARSE_FAILURES_SQL = f"""
WITH l AS ({SELECTED_LINES_SQL})
SELECT source_file, 'valeur_fonciere' AS field,
       CAST(count(*) FILTER (WHERE valeur_fonciere IS NULL) AS BIGINT) AS n_missing,
       CAST(count(*) FILTER (WHERE valeur_fonciere IS NOT NULL AND ({decimal_sql('valeur_fonciere')}) IS NULL) AS BIGINT) AS n_unparseable
FROM l GROUP BY source_file
UNION ALL
SELECT source_file, 'surface_reelle_bati',
       CAST(count(*) FILTER (WHERE surface_reelle_bati IS NULL) AS BIGINT),
       CAST(count(*) FILTER (WHERE surface_reelle_bati IS NOT NULL AND ({decimal_sql('surface_reelle_bati')}) IS NULL) AS BIGINT)
FROM l GROUP BY source_file
UNION ALL
SELECT source_file, 'date_mutation',
       CAST(count(*) FILTER (WHERE date_mutation IS NULL) AS BIGINT),
       CAST(count(*) FILTER (WHERE date_mutation IS NOT NULL AND ({DATE_SQL}) IS NULL) AS BIGINT)
FROM l GROUP BY source_file
"""

COMMUNE_SPELLINGS_SQL = f"""
SELECT code_departement, upper(trim(commune, ' ')) AS commune, commune AS raw_commune,
       CAST(count(*) AS BIGINT) AS n_lines
FROM ({SELECTED_LINES_SQL}) l
WHERE commune IS NOT NULL
GROUP BY code_departement, upper(trim(commune, ' ')), commune
"""

LINES_BY_FILE_AND_YEAR_SQL = f"""
SELECT source_file, annee, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(*) FILTER (WHERE {' AND '.join(_RULES.values())}) AS BIGINT) AS n_eligible
FROM ({CLEAN_TRANSACTIONS_SQL}) c
GROUP BY source_file, annee
"""

LOAD_SUMMARY_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS n_rows, CAST(min(annee) AS INTEGER) AS min_annee,
       CAST(max(annee) AS INTEGER) AS max_annee
FROM ({YEARLY_TRENDS_SQL}) t
"""

BATCH_PREVIEW_SQL = f"""
SELECT source_file, code_dept, commune, annee, prix_median, nb_ventes FROM (
  SELECT *, row_number() OVER (PARTITION BY source_file
           ORDER BY code_dept ASC NULLS FIRST, commune ASC NULLS FIRST, annee ASC NULLS FIRST) AS rn
  FROM ({YEARLY_TRENDS_PER_FILE_SQL}) t) x
WHERE rn <= 5
"""

KEYS_SPANNING_FILES_SQL = f"""
SELECT t.code_dept, t.commune, t.annee, f.n_files, t.nb_ventes, t.prix_median
FROM ({YEARLY_TRENDS_SQL}) t
JOIN (SELECT code_departement AS code_dept, commune, annee,
             CAST(count(DISTINCT source_file) AS BIGINT) AS n_files
      FROM ({ELIGIBLE_SALES_SQL}) e GROUP BY ALL HAVING count(DISTINCT source_file) >= 2) f
  ON t.code_dept IS NOT DISTINCT FROM f.code_dept AND t.commune IS NOT DISTINCT FROM f.commune
 AND t.annee IS NOT DISTINCT FROM f.annee
"""

READ_STORE_SQL = "SELECT code_dept, commune, annee, prix_median, nb_ventes FROM tendances"


def _cells(source: str, start: int = 2020, end: int = 2024) -> str:
    return f"""
SELECT code_dept, commune,
       avg(CASE WHEN annee = {start} THEN prix_median END) AS prix_start,
       avg(CASE WHEN annee = {end} THEN prix_median END) AS prix_end
FROM ({source}) s
WHERE code_dept IS NOT NULL AND commune IS NOT NULL AND annee IN ({start}, {end})
GROUP BY code_dept, commune
"""


def _comparable(source: str) -> str:
    return f"""
SELECT code_dept, commune, prix_start, prix_end,
       (prix_end - prix_start) / prix_start * 100 AS evolution
FROM ({_cells(source)}) c
WHERE prix_start IS NOT NULL AND prix_end IS NOT NULL AND prix_start <> 0
"""


def _top(source: str, where: str = "true") -> str:
    return f"""
SELECT code_dept, CAST(rank AS INTEGER) AS rank, commune, prix_start, prix_end, evolution FROM (
  SELECT *, row_number() OVER (PARTITION BY code_dept ORDER BY evolution DESC, commune ASC) AS rank
  FROM ({_comparable(source)}) c WHERE {where}) r
WHERE rank <= 10
"""


def _status(source: str) -> str:
    return f"""
SELECT d.code_dept,
       CASE WHEN NOT d.has_start OR NOT d.has_end THEN 'missing_year'
            WHEN coalesce(c.n, 0) = 0 THEN 'no_comparable' ELSE 'ok' END AS status,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n_comparable
FROM (SELECT code_dept,
             coalesce(bool_or(commune IS NOT NULL AND annee = 2020), false) AS has_start,
             coalesce(bool_or(commune IS NOT NULL AND annee = 2024), false) AS has_end
      FROM ({source}) s WHERE code_dept IS NOT NULL GROUP BY code_dept) d
LEFT JOIN (SELECT code_dept, count(*) FILTER (WHERE prix_start IS NOT NULL AND prix_end IS NOT NULL) AS n
           FROM ({_cells(source)}) x GROUP BY code_dept) c ON c.code_dept = d.code_dept
"""


PRICE_MATRIX_SQL = "SELECT code_dept, commune, " + ", ".join(
    f"avg(CASE WHEN annee = {y} THEN prix_median END) AS prix_{y}" for y in range(2019, 2025)) + """
FROM tendances
WHERE code_dept IS NOT NULL AND commune IS NOT NULL AND annee BETWEEN 2019 AND 2024
GROUP BY code_dept, commune
"""

YEAR_COVERAGE_SQL = """
SELECT code_dept,
       coalesce(bool_or(commune IS NOT NULL AND annee = 2020), false) AS has_start,
       coalesce(bool_or(commune IS NOT NULL AND annee = 2024), false) AS has_end
FROM tendances WHERE code_dept IS NOT NULL GROUP BY code_dept
"""

GROWTH_STATUS_SQL = _status("SELECT * FROM tendances")
COMPARABLE_COMMUNES_SQL = _comparable("SELECT * FROM tendances")
TOP_GROWTH_SQL = _top("SELECT * FROM tendances", "code_dept = '33'")
TOP_GROWTH_BY_DEPARTMENT_SQL = _top("SELECT * FROM tendances")

COMMUNE_HISTORY_SQL = """
SELECT annee, prix_median, nb_ventes FROM tendances
WHERE code_dept = '33' AND commune = 'MONTFÉRAC-LA-SOURCE' ORDER BY annee
"""

HAS_TREND_SQL = """
SELECT code_dept, commune, CAST(count(*) AS BIGINT) AS n_rows, count(*) > 1 AS has_trend
FROM tendances WHERE code_dept IS NOT NULL AND commune IS NOT NULL GROUP BY code_dept, commune
"""

GROWTH_ALL_YEAR_PAIRS_SQL = """
WITH cells AS (
  SELECT code_dept, commune, annee, avg(prix_median) AS cell FROM tendances
  WHERE code_dept IS NOT NULL AND commune IS NOT NULL AND annee BETWEEN 2019 AND 2024
  GROUP BY code_dept, commune, annee)
SELECT a.code_dept, a.commune, a.annee AS start_year, b.annee AS end_year,
       (b.cell - a.cell) / a.cell * 100 AS evolution
FROM cells a JOIN cells b ON a.code_dept = b.code_dept AND a.commune = b.commune AND a.annee < b.annee
WHERE a.cell <> 0
"""

LIST_DEPARTMENTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY code_dept) AS INTEGER) AS position, code_dept
FROM (SELECT DISTINCT code_dept FROM tendances WHERE code_dept IS NOT NULL) d
"""

LIST_COMMUNES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY commune) AS INTEGER) AS position, commune
FROM (SELECT DISTINCT commune FROM tendances WHERE code_dept = '33' AND commune IS NOT NULL) c
"""

STORE_DUPLICATE_KEYS_SQL = """
SELECT code_dept, commune, annee, CAST(count(*) AS BIGINT) AS n_docs,
       CAST(count(DISTINCT prix_median) AS BIGINT) AS n_distinct_prices,
       avg(prix_median) AS prix_avg, CAST(sum(nb_ventes) AS BIGINT) AS nb_ventes
FROM tendances GROUP BY code_dept, commune, annee HAVING count(*) >= 2
"""

STORE_COVERAGE_GAPS_SQL = """
WITH spans AS (
  SELECT code_dept, commune, min(annee) AS first_year, max(annee) AS last_year FROM tendances
  WHERE code_dept IS NOT NULL AND commune IS NOT NULL AND annee IS NOT NULL GROUP BY ALL),
expected AS (
  SELECT code_dept, commune, CAST(unnest(range(first_year, last_year + 1)) AS INTEGER) AS annee FROM spans)
SELECT e.code_dept, e.commune, e.annee AS missing_annee FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM tendances t
                  WHERE t.code_dept = e.code_dept AND t.commune = e.commune AND t.annee = e.annee)
"""

REFRESH_DIFF_SQL = f"""
WITH n AS ({YEARLY_TRENDS_SQL}),
o AS (SELECT code_dept, commune, annee, avg(prix_median) AS old_prix,
             CAST(sum(nb_ventes) AS BIGINT) AS old_nb
      FROM tendances GROUP BY code_dept, commune, annee)
SELECT coalesce(n.code_dept, o.code_dept) AS code_dept,
       CASE WHEN n.annee IS NOT NULL THEN n.commune ELSE o.commune END AS commune,
       coalesce(n.annee, o.annee) AS annee,
       CASE WHEN o.annee IS NULL THEN 'added' WHEN n.annee IS NULL THEN 'removed'
            WHEN abs(n.prix_median - o.old_prix) < 0.005 AND n.nb_ventes = o.old_nb THEN 'same'
            ELSE 'changed' END AS change,
       n.prix_median AS new_prix, n.nb_ventes AS new_nb, o.old_prix, o.old_nb
FROM n FULL OUTER JOIN o
  ON n.code_dept IS NOT DISTINCT FROM o.code_dept AND n.commune IS NOT DISTINCT FROM o.commune
 AND n.annee = o.annee
"""

RAW_TO_TOP_GROWTH_BY_DEPARTMENT_SQL = _top(YEARLY_TRENDS_SQL)
RAW_TO_TOP_GROWTH_PER_FILE_SQL = _top(YEARLY_TRENDS_PER_FILE_SQL)
RAW_TO_GROWTH_STATUS_SQL = _status(YEARLY_TRENDS_SQL)
RAW_TO_COMMUNE_HISTORY_SQL = f"""
SELECT annee, prix_median, nb_ventes FROM ({YEARLY_TRENDS_SQL}) t
WHERE code_dept = '33' AND commune = 'MONTFÉRAC-LA-SOURCE' ORDER BY annee
"""

ANSWER_SELECTION_HISTORY_SQL = """
SELECT s.selection_id, t.annee, t.prix_median, t.nb_ventes
FROM selections s JOIN tendances t ON s.code_dept = t.code_dept AND s.commune = t.commune
WHERE s.commune IS NOT NULL
"""

ANSWER_SELECTION_STATUS_SQL = f"""
SELECT s.selection_id, coalesce(g.status, 'missing_year') AS status,
       CASE WHEN s.commune IS NULL THEN NULL ELSE CAST(coalesce(h.n, 0) AS BIGINT) END AS n_history,
       CASE WHEN s.commune IS NULL THEN NULL ELSE coalesce(h.n, 0) > 1 END AS has_trend
FROM selections s
LEFT JOIN ({GROWTH_STATUS_SQL}) g ON g.code_dept = s.code_dept
LEFT JOIN (SELECT code_dept, commune, count(*) AS n FROM tendances
           WHERE code_dept IS NOT NULL AND commune IS NOT NULL GROUP BY ALL) h
  ON h.code_dept = s.code_dept AND h.commune = s.commune
"""

ANSWER_SELECTION_TOP_GROWTH_SQL = f"""
SELECT s.selection_id, t.rank, t.commune, t.evolution
FROM selections s JOIN ({TOP_GROWTH_BY_DEPARTMENT_SQL}) t ON t.code_dept = s.code_dept
"""

# Job name -> statement, for the jobs whose result SQL can state exactly.
BY_JOB = {
    "source_files": SOURCE_FILES_SQL,
    "read_transactions": READ_TRANSACTIONS_SQL,
    "clean_transactions": CLEAN_TRANSACTIONS_SQL,
    "eligible_sales": ELIGIBLE_SALES_SQL,
    "filter_funnel": FILTER_FUNNEL_SQL,
    "rejected_lines": REJECTED_LINES_SQL,
    "parse_failures": PARSE_FAILURES_SQL,
    "commune_spellings": COMMUNE_SPELLINGS_SQL,
    "lines_by_file_and_year": LINES_BY_FILE_AND_YEAR_SQL,
    "yearly_trends": YEARLY_TRENDS_SQL,
    "yearly_trends_per_file": YEARLY_TRENDS_PER_FILE_SQL,
    "department_yearly_trends": DEPARTMENT_YEARLY_TRENDS_SQL,
    "yearly_trends_by_property_type": YEARLY_TRENDS_BY_PROPERTY_TYPE_SQL,
    "yearly_trends_by_commune_code": YEARLY_TRENDS_BY_COMMUNE_CODE_SQL,
    "monthly_department_trends": MONTHLY_DEPARTMENT_TRENDS_SQL,
    "price_per_m2_deciles": PRICE_PER_M2_DECILES_SQL,
    "store_coverage_gaps": STORE_COVERAGE_GAPS_SQL,
    "load_summary": LOAD_SUMMARY_SQL,
    "batch_preview": BATCH_PREVIEW_SQL,
    "keys_spanning_files": KEYS_SPANNING_FILES_SQL,
    "read_store": READ_STORE_SQL,
    "price_matrix": PRICE_MATRIX_SQL,
    "year_coverage": YEAR_COVERAGE_SQL,
    "growth_status": GROWTH_STATUS_SQL,
    "comparable_communes": COMPARABLE_COMMUNES_SQL,
    "top_growth": TOP_GROWTH_SQL,
    "top_growth_by_department": TOP_GROWTH_BY_DEPARTMENT_SQL,
    "commune_history": COMMUNE_HISTORY_SQL,
    "has_trend": HAS_TREND_SQL,
    "growth_all_year_pairs": GROWTH_ALL_YEAR_PAIRS_SQL,
    "list_departments": LIST_DEPARTMENTS_SQL,
    "list_communes": LIST_COMMUNES_SQL,
    "store_duplicate_keys": STORE_DUPLICATE_KEYS_SQL,
    "refresh_diff": REFRESH_DIFF_SQL,
    "raw_to_top_growth_by_department": RAW_TO_TOP_GROWTH_BY_DEPARTMENT_SQL,
    "raw_to_top_growth_per_file": RAW_TO_TOP_GROWTH_PER_FILE_SQL,
    "raw_to_growth_status": RAW_TO_GROWTH_STATUS_SQL,
    "raw_to_commune_history": RAW_TO_COMMUNE_HISTORY_SQL,
    "answer_selection_history": ANSWER_SELECTION_HISTORY_SQL,
    "answer_selection_status": ANSWER_SELECTION_STATUS_SQL,
    "answer_selection_top_growth": ANSWER_SELECTION_TOP_GROWTH_SQL,
}
