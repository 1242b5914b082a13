"""Reference SQL (DuckDB dialect) for the jobs over whole sales, corrections and
price distributions, over the views that ``reference_sql`` describes."""

from __future__ import annotations

from price_trends.plans.reference_sql import DATE_SQL, SELECTED_LINES_SQL, clean_sql, decimal_sql, eligible_sql
from price_trends.schema import RAW_COLUMNS

STREET_SQL = "no_voie, btq, type_de_voie, voie"
HOUSE_SQL = f"code_departement, code_commune, {STREET_SQL}"

SALES_BY_DISPOSITION_SQL = f"""
SELECT code_departement AS code_dept, commune, annee, CAST(sum(k) AS BIGINT) AS nb_ventes, count(*) AS nb_dispositions
FROM (SELECT code_departement, commune, annee, count(*) AS k
      FROM ({eligible_sql(clean_sql(', ' + STREET_SQL))}) e
      GROUP BY code_departement, commune, annee, date_mutation, valeur_fonciere, {STREET_SQL}) d
GROUP BY ALL
"""

_SAME_LINE = " AND ".join(f"l.{c} IS NOT DISTINCT FROM c.{c}" for c in RAW_COLUMNS
                          if c not in ("source_file", "valeur_fonciere"))

APPLY_CORRECTIONS_SQL = f"""
WITH l AS ({SELECTED_LINES_SQL})
SELECT * FROM l WHERE contains(source_file, 'rectificatif')
   OR NOT EXISTS (SELECT 1 FROM l c WHERE contains(c.source_file, 'rectificatif') AND {_SAME_LINE})
"""

WHOLE_SALES_SQL = f"""
WITH once AS (SELECT DISTINCT {', '.join(RAW_COLUMNS[1:])} FROM ({SELECTED_LINES_SQL}) l WHERE nature_mutation = 'Vente'),
typed AS (SELECT {DATE_SQL} AS date_mutation, {decimal_sql('valeur_fonciere')} AS valeur_fonciere, {HOUSE_SQL},
                 coalesce(type_local, '') AS kind, {decimal_sql('surface_reelle_bati')} AS surface FROM once),
sales AS (SELECT date_mutation, valeur_fonciere, {HOUSE_SQL}, count(*) AS n_lignes,
                 count(*) FILTER (kind = 'Maison') AS n_maisons, count(*) FILTER (kind = 'Appartement') AS n_appartements,
                 sum(surface) FILTER (kind IN ('Maison', 'Appartement')) AS surface_bati,
                 count(*) FILTER (kind IN ('Maison', 'Appartement') AND surface IS NULL) AS unmeasured
          FROM typed WHERE date_mutation IS NOT NULL AND valeur_fonciere IS NOT NULL GROUP BY ALL)
SELECT * EXCLUDE (unmeasured), valeur_fonciere / surface_bati AS prix_m2 FROM sales
WHERE n_maisons + n_appartements > 0 AND unmeasured = 0 AND surface_bati > 15 AND valeur_fonciere > 20000
  AND valeur_fonciere / surface_bati > 500 AND valeur_fonciere / surface_bati < 20000
"""

RESOLD_HOUSES_SQL = f"""
WITH daily AS (SELECT {HOUSE_SQL}, date_mutation, max(valeur_fonciere) AS price FROM ({WHOLE_SALES_SQL}) s
               WHERE n_maisons = 1 AND n_appartements = 0 AND code_departement IS NOT NULL AND code_commune IS NOT NULL
                 AND no_voie IS NOT NULL AND voie IS NOT NULL
               GROUP BY {HOUSE_SQL}, date_mutation HAVING count(*) = 1),
pairs AS (SELECT {HOUSE_SQL}, lag(date_mutation) OVER w AS date_achat, lag(price) OVER w AS prix_achat,
                 date_mutation AS date_revente, price AS prix_revente
          FROM daily WINDOW w AS (PARTITION BY {HOUSE_SQL} ORDER BY date_mutation))
SELECT *, (prix_revente - prix_achat) / prix_achat * 100 AS evolution FROM pairs WHERE date_achat IS NOT NULL
"""

COMPARABLE_SALES_SQL = f"""
WITH homes AS (SELECT * FROM ({WHOLE_SALES_SQL}) w WHERE n_maisons + n_appartements = 1),
sold AS (SELECT *, row_number() OVER () AS id FROM homes WHERE year(date_mutation) = 2024),
near AS (SELECT s.id, h.prix_m2, row_number() OVER (PARTITION BY s.id ORDER BY abs(h.surface_bati - s.surface_bati),
                                                    h.date_mutation DESC, h.prix_m2) AS place
         FROM sold s JOIN homes h USING (n_maisons, code_departement, code_commune)
         WHERE s.date_mutation - h.date_mutation BETWEEN 1 AND 730),
best AS (SELECT id, count(*) AS n_comparables, median(prix_m2) AS prix_m2_comparables FROM near WHERE place <= 5 GROUP BY id)
SELECT s.* EXCLUDE (id), coalesce(n_comparables, 0) AS n_comparables, prix_m2_comparables,
       (prix_m2 - prix_m2_comparables) / prix_m2_comparables * 100 AS ecart
FROM sold s LEFT JOIN best USING (id)
"""

_ELIGIBLE = eligible_sql(clean_sql())

PRICE_PER_M2_DECILES_BY_PROPERTY_TYPE_SQL = f"""
SELECT code_dept, annee, type_local, CAST(d AS INTEGER) AS decile,
       CAST(round(CAST(q[d] AS DECIMAL(18, 8)), 2) AS DOUBLE) AS prix_m2, nb_ventes
FROM (SELECT code_departement AS code_dept, annee, type_local, count(*) AS nb_ventes,
             quantile_cont(prix_m2, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS q
      FROM ({_ELIGIBLE}) e GROUP BY code_departement, annee, type_local) g, range(1, 10) t(d)
"""

GROWTH_CONFIDENCE_SQL = f"""
WITH s AS (SELECT code_departement AS code_dept, commune, annee, list_sort(list(prix_m2)) AS p, count(*) AS n,
                  CAST(floor(count(*) / 2 - sqrt(count(*))) AS BIGINT) AS j,
                  CAST(round(CAST(median(prix_m2) AS DECIMAL(18, 8)), 2) AS DOUBLE) AS m
           FROM ({_ELIGIBLE}) e WHERE code_departement IS NOT NULL AND commune IS NOT NULL AND annee IN (2020, 2024) GROUP BY ALL),
y AS (SELECT *, CASE WHEN j >= 1 THEN p[j] END AS low, CASE WHEN j >= 1 THEN p[n - j + 1] END AS high FROM s)
SELECT a.code_dept, a.commune, a.n AS n_start, b.n AS n_end, (b.m - a.m) / a.m * 100 AS evolution,
       a.low AS low_start, a.high AS high_start, b.low AS low_end, b.high AS high_end,
       CASE WHEN b.low > a.high THEN 'rise' WHEN b.high < a.low THEN 'fall' ELSE 'unclear' END AS verdict
FROM y a JOIN y b USING (code_dept, commune) WHERE a.annee = 2020 AND b.annee = 2024
"""

BY_JOB = {
    "sales_by_disposition": SALES_BY_DISPOSITION_SQL,
    "apply_corrections": APPLY_CORRECTIONS_SQL,
    "whole_sales": WHOLE_SALES_SQL,
    "resold_houses": RESOLD_HOUSES_SQL,
    "comparable_sales": COMPARABLE_SALES_SQL,
    "price_per_m2_deciles_by_property_type": PRICE_PER_M2_DECILES_BY_PROPERTY_TYPE_SQL,
    "growth_confidence": GROWTH_CONFIDENCE_SQL,
}
