"""The same results as the jobs in ``views`` and ``fetch``, stated as SQL for DuckDB.

Each statement reads the raw tables registered as views under their own names and
derives every step on its own (window functions where the jobs aggregate, a
recursive walk of the org-unit tree where the jobs hop a fixed number of levels),
so the tests compare two independent routes to each result.  Statements embed the
default parameters of their job.
"""

from __future__ import annotations

# Shared derivation: clean values, the hierarchy, EMR flags, attributes, history,
# weights and the fact table ``combined``.
BASE = """
WITH RECURSIVE
dedup AS (
  SELECT DISTINCT facility_uid, de_uid, coc_uid, period, value, last_updated, ou_uid
  FROM indicator_values
), cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY facility_uid, de_uid, coc_uid, period
      ORDER BY last_updated DESC, value DESC NULLS LAST, ou_uid DESC NULLS LAST) AS rn
    FROM dedup) WHERE rn = 1
), de AS (
  SELECT de_uid, indicator, source FROM data_elements
  WHERE indicator IS NOT NULL AND source IN ('MOH', 'PEPFAR')
), status AS (
  SELECT c.facility_uid, c.de_uid, c.coc_uid, c.period, de.indicator, de.source,
         c.value, c.last_updated, c.ou_uid,
         CASE WHEN NOT EXISTS (SELECT 1 FROM facilities f WHERE f.facility_uid = c.facility_uid)
                THEN 'unknown_facility'
              WHEN de.indicator IS NULL THEN 'unknown_element'
              WHEN c.period < 2018 OR c.period > 2026 THEN 'bad_period'
              WHEN c.value IS NULL THEN 'null_value'
              WHEN c.value < 0 THEN 'negative_value'
         END AS reason
  FROM cur c LEFT JOIN de ON c.de_uid = de.de_uid
), clean AS (
  SELECT facility_uid, de_uid, coc_uid, period, indicator, source, value, last_updated, ou_uid
  FROM status WHERE reason IS NULL
), adorned AS (
  SELECT facility_uid, min(ou_uid) AS ou_uid, indicator, period,
         sum(CASE WHEN source = 'MOH' THEN value END) AS moh,
         sum(CASE WHEN source = 'PEPFAR' THEN value END) AS pepfar
  FROM clean GROUP BY facility_uid, indicator, period
), anc AS (
  SELECT uid AS unit_uid, uid, name, level, parent_uid, 0 AS hops FROM org_units
  UNION ALL
  SELECT a.unit_uid, o.uid, o.name, o.level, o.parent_uid, a.hops + 1
  FROM anc a JOIN org_units o ON o.uid = a.parent_uid
  WHERE a.hops < 20
), unit_flat AS (
  SELECT unit_uid,
    max(CASE WHEN level = 1 THEN uid END) AS global_uid,
    max(CASE WHEN level = 3 THEN uid END) AS ou_uid, max(CASE WHEN level = 3 THEN name END) AS ou,
    max(CASE WHEN level = 4 THEN uid END) AS snu1_uid, max(CASE WHEN level = 4 THEN name END) AS snu1,
    max(CASE WHEN level = 5 THEN uid END) AS snu2_uid, max(CASE WHEN level = 5 THEN name END) AS snu2,
    max(CASE WHEN level = 6 THEN uid END) AS snu3_uid, max(CASE WHEN level = 6 THEN name END) AS snu3
  FROM anc GROUP BY unit_uid
), flat AS (
  SELECT f.facility_uid, f.facility_name AS facility, f.level AS facility_level,
         u.ou, u.ou_uid, u.snu1, u.snu1_uid, u.snu2, u.snu2_uid, u.snu3, u.snu3_uid
  FROM facilities f JOIN unit_flat u ON f.parent_uid = u.unit_uid
  WHERE u.ou_uid IS NOT NULL
), emr AS (
  SELECT e.facility_uid, d.indicator, p.fiscal_year AS period, bool_or(e.value > 0) AS emr_present
  FROM emr_values e
  JOIN (SELECT de_uid, indicator FROM data_elements WHERE source = 'EMR') d ON e.de_uid = d.de_uid
  JOIN periods p ON e.pe_uid = p.pe_uid
  WHERE e.value IS NOT NULL
  GROUP BY 1, 2, 3
), attrs AS (
  SELECT facility_uid, any_value(moh_id) AS moh_id, any_value(longitude) AS longitude,
         any_value(latitude) AS latitude
  FROM site_attributes GROUP BY facility_uid
), history AS (
  SELECT ou_name, period, indicator, any_value(has_disag_mapping) AS has_disag_mapping,
         any_value(has_mapping_result_data) AS has_mapping_result_data,
         any_value(has_results_data) AS has_results_data, any_value(imported_at) AS imported_at
  FROM import_history GROUP BY ou_name, period, indicator
), base AS (
  SELECT h.ou, h.ou_uid, h.snu1, h.snu1_uid, h.snu2, h.snu2_uid, h.snu3, h.snu3_uid,
         h.facility, a.facility_uid, a.indicator, a.period, a.moh, a.pepfar,
         CASE WHEN a.moh IS NOT NULL AND a.pepfar IS NOT NULL THEN 'Both'
              WHEN a.moh IS NOT NULL THEN 'MOH' ELSE 'PEPFAR' END AS reported_by,
         e.emr_present
  FROM adorned a JOIN flat h ON a.facility_uid = h.facility_uid
  LEFT JOIN emr e ON a.facility_uid = e.facility_uid AND a.indicator = e.indicator
                 AND a.period = e.period
), w AS (
  SELECT *,
    CASE WHEN reported_by = 'Both' THEN
      CASE WHEN moh = 0 AND pepfar = 0 THEN 1.0 ELSE least(moh, pepfar) / greatest(moh, pepfar) END
    END AS sim,
    sum(CASE WHEN reported_by = 'Both' THEN pepfar END)
      OVER (PARTITION BY ou_uid, indicator, period) AS t_ou,
    sum(CASE WHEN reported_by = 'Both' THEN pepfar END)
      OVER (PARTITION BY ou_uid, snu1_uid, indicator, period) AS t_snu1,
    sum(CASE WHEN reported_by = 'Both' THEN pepfar END)
      OVER (PARTITION BY ou_uid, snu1_uid, snu2_uid, indicator, period) AS t_snu2,
    sum(CASE WHEN reported_by = 'Both' THEN pepfar END)
      OVER (PARTITION BY ou_uid, emr_present, indicator, period) AS t_emr
  FROM base
), wt AS (
  SELECT *,
    CASE WHEN reported_by = 'Both' AND t_ou <> 0 THEN pepfar / t_ou END AS ou_weighting,
    CASE WHEN reported_by = 'Both' AND t_snu1 <> 0 THEN pepfar / t_snu1 END AS snu1_weighting,
    CASE WHEN reported_by = 'Both' AND t_snu2 <> 0 THEN pepfar / t_snu2 END AS snu2_weighting,
    CASE WHEN reported_by = 'Both' AND t_emr <> 0 THEN pepfar / t_emr END AS emr_weighting
  FROM w
), weighted AS (
  SELECT *, ou_weighting * sim AS ou_concordance, snu1_weighting * sim AS snu1_concordance,
         snu2_weighting * sim AS snu2_concordance, emr_weighting * sim AS emr_concordance
  FROM wt
), combined AS (
  SELECT w.ou, w.ou_uid, w.snu1, w.snu1_uid, w.snu2, w.snu2_uid, w.snu3, w.snu3_uid,
         w.facility, w.facility_uid, w.indicator, w.period, w.moh, w.pepfar, w.reported_by,
         w.ou_weighting, w.ou_concordance, w.snu1_concordance, w.snu2_concordance,
         w.emr_concordance,
         CASE WHEN moh IS NOT NULL AND pepfar IS NOT NULL THEN abs(pepfar - moh) END
           AS absolute_difference,
         w.emr_present, a.moh_id, a.longitude, a.latitude
  FROM weighted w LEFT JOIN attrs a ON w.facility_uid = a.facility_uid
), summary AS (
  SELECT coalesce(g.ou, h.ou_name) AS ou, coalesce(g.indicator, h.indicator) AS indicator,
         coalesce(g.period, h.period) AS period, moh_total, pepfar_total, moh_aligned,
         concordance, has_disag_mapping, has_mapping_result_data, has_results_data
  FROM (
    SELECT ou, indicator, period, sum(moh) AS moh_total, sum(pepfar) AS pepfar_total,
           count(*) AS moh_aligned,
           CASE WHEN count(ou_concordance) = count(*) THEN sum(ou_concordance) END AS concordance
    FROM combined WHERE reported_by = 'Both' GROUP BY ou, indicator, period
  ) g FULL OUTER JOIN history h
    ON g.ou = h.ou_name AND g.indicator = h.indicator AND g.period = h.period
), matching AS (
  SELECT coalesce(g.ou, h.ou_name) AS ou, coalesce(g.indicator, h.indicator) AS indicator,
         coalesce(g.period, h.period) AS period, reported_by, site_count, moh_total,
         pepfar_total, concordance, has_disag_mapping, has_mapping_result_data, has_results_data
  FROM (
    SELECT ou, indicator, period, reported_by, count(*) AS site_count,
           CASE WHEN count(moh) = count(*) THEN sum(moh) END AS moh_total,
           CASE WHEN count(pepfar) = count(*) THEN sum(pepfar) END AS pepfar_total,
           CASE WHEN count(ou_concordance) = count(*) THEN sum(ou_concordance) END AS concordance
    FROM combined GROUP BY ou, indicator, period, reported_by
  ) g FULL OUTER JOIN history h
    ON g.ou = h.ou_name AND g.indicator = h.indicator AND g.period = h.period
), site_rows AS (
  SELECT ou, facility_uid,
         CASE WHEN snu3 IS NULL
              THEN concat_ws('/', coalesce(ou, 'NA'), coalesce(snu1, 'NA'), coalesce(snu2, 'NA'),
                             coalesce(facility, 'NA'))
              ELSE concat_ws('/', coalesce(ou, 'NA'), coalesce(snu1, 'NA'), coalesce(snu2, 'NA'),
                             coalesce(snu3, 'NA'), coalesce(facility, 'NA')) END AS facility_path,
         indicator, period, moh, pepfar, abs(pepfar - moh) AS difference
  FROM combined WHERE reported_by = 'Both'
), scatter AS (
  SELECT ou, facility, facility_uid, indicator, period, pepfar, moh,
         ou_concordance / ou_weighting AS unweighted_concordance
  FROM combined
  WHERE reported_by = 'Both' AND period IN (2023) AND ou_weighting <> 0
    AND ou_concordance IS NOT NULL AND ou_concordance / ou_weighting <> 1
), totals AS (
  SELECT ou,
    CASE WHEN GROUPING(indicator) = 0 AND GROUPING(period) = 0 THEN 'cell'
         WHEN GROUPING(indicator) = 0 THEN 'row'
         WHEN GROUPING(period) = 0 THEN 'column' ELSE 'grand' END AS total_kind,
    indicator, period, coalesce(sum(ou_concordance), 0) AS value, count(*) AS n_rows
  FROM combined
  GROUP BY GROUPING SETS ((ou, indicator, period), (ou, indicator), (ou, period), (ou))
), dash AS (
  SELECT g.ou, g.indicator, g.period,
    regexp_replace(CASE WHEN h.has_disag_mapping IS NULL OR h.has_disag_mapping = 'None'
                        THEN h.has_mapping_result_data ELSE h.has_disag_mapping END,
                   '^(Data |Mapping )', '') AS disaggregation,
    moh_sites, pepfar_sites, both_sites,
    CASE WHEN moh_sites > 0 AND pepfar_sites > 0
         THEN round((both_sites / moh_sites * 100)::DECIMAL(38, 10), 2)::DOUBLE END
      AS pct_moh_supported,
    CASE WHEN moh_sites > 0 AND pepfar_sites > 0
         THEN round((abs(round((both_sites / pepfar_sites * 100)::DECIMAL(38, 10), 2)::DOUBLE
                         / 100 - 1) * 100)::DECIMAL(38, 10), 2)::DOUBLE END
      AS pct_pepfar_not_in_moh,
    CASE WHEN ps > 0 AND ms > 0 THEN round((ps / ms * 100)::DECIMAL(38, 10), 2)::DOUBLE END
      AS pct_results_supported,
    CASE WHEN cs > 0 THEN round((cs * 100)::DECIMAL(38, 10), 2)::DOUBLE END AS weighted_concordance,
    CASE WHEN ds > 0 THEN ds END AS abs_diff,
    CASE WHEN ds > 0 THEN format('{:,}', ds::BIGINT) END AS abs_diff_text,
    CASE WHEN ds > 0 THEN round((ds / both_sites)::DECIMAL(38, 10), 0)::DOUBLE END AS abs_diff_mean
  FROM (
    SELECT ou, indicator, period,
      count(*) FILTER (WHERE reported_by IN ('Both', 'MOH')) AS moh_sites,
      count(*) FILTER (WHERE reported_by IN ('Both', 'PEPFAR')) AS pepfar_sites,
      count(*) FILTER (WHERE reported_by = 'Both') AS both_sites,
      sum(pepfar) FILTER (WHERE reported_by IN ('Both', 'PEPFAR')) AS ps,
      sum(moh) FILTER (WHERE reported_by IN ('Both', 'MOH')) AS ms,
      sum(ou_concordance) FILTER (WHERE reported_by = 'Both') AS cs,
      sum(absolute_difference) FILTER (WHERE reported_by = 'Both') AS ds
    FROM combined GROUP BY ou, indicator, period
  ) g LEFT JOIN history h
    ON g.ou = h.ou_name AND g.indicator = h.indicator AND g.period = h.period
), indicator_ord AS (
  SELECT * FROM (VALUES ('HTS_TST', 1), ('PMTCT_ART', 2), ('PMTCT_STAT', 3),
    ('TB_PREV_LEGACY', 4), ('TB_PREV', 5), ('TX_NEW', 6), ('TX_CURR', 7),
    ('TX_PVLS_NUM', 8), ('TX_PVLS_DEN', 9)) t(indicator, ord)
)
"""

SIMILARITY = ("CASE WHEN moh = 0 AND pepfar = 0 THEN 1.0 "
              "ELSE least(moh, pepfar) / greatest(moh, pepfar) END")


def _round(expr: str, digits: int) -> str:
    """Half-away-from-zero rounding of a double on its decimal value."""
    return f"round(({expr})::DECIMAL(38, 10), {digits})::DOUBLE"


INGEST_INDICATOR_VALUES = BASE + "SELECT * FROM clean"

QUARANTINE_INDICATOR_VALUES = BASE + """
SELECT facility_uid, de_uid, coc_uid, period, value, last_updated, ou_uid, reason
FROM status WHERE reason IS NOT NULL"""

ADORN_INDICATOR_DATA = BASE + """
SELECT facility_uid, ou_uid, indicator, period, moh, pepfar,
       CASE WHEN moh IS NOT NULL AND pepfar IS NOT NULL THEN 'Both'
            WHEN moh IS NOT NULL THEN 'MOH' ELSE 'PEPFAR' END AS reported_by
FROM adorned"""

VALUES_BY_DISAGGREGATE = BASE + """
SELECT facility_uid, indicator, period, coc_uid, any_value(cc.coc_name) AS coc_name,
       max(CASE WHEN source = 'MOH' THEN value END) AS moh,
       max(CASE WHEN source = 'PEPFAR' THEN value END) AS pepfar,
       CASE WHEN count(*) FILTER (WHERE source = 'MOH') > 0
             AND count(*) FILTER (WHERE source = 'PEPFAR') > 0 THEN 'Both'
            WHEN count(*) FILTER (WHERE source = 'MOH') > 0 THEN 'MOH' ELSE 'PEPFAR' END
         AS reported_by
FROM clean LEFT JOIN category_combos cc USING (coc_uid)
GROUP BY facility_uid, indicator, period, coc_uid"""

FLATTEN_ORG_HIERARCHY = BASE + "SELECT * FROM flat"

ADORN_EMR_PRESENCE = BASE + "SELECT facility_uid, indicator, period, emr_present FROM emr"

CLEAN_SITE_ATTRIBUTES = BASE + "SELECT * FROM attrs"

LATEST_IMPORT_HISTORY = BASE + """
SELECT ou_name, period, indicator, has_disag_mapping, has_mapping_result_data,
       has_results_data, imported_at FROM history"""

ADORN_WEIGHTS = BASE + """
SELECT facility_uid, indicator, period, reported_by, ou_weighting, ou_concordance,
       snu1_weighting, snu1_concordance, snu2_weighting, snu2_concordance, emr_weighting,
       emr_concordance
FROM weighted"""

BUILD_COMBINED_DATA = BASE + "SELECT * FROM combined"

COUNTRY_SUMMARY = BASE + "SELECT * FROM summary"

COUNTRY_SUMMARY_FILTERED = BASE + """
SELECT * FROM summary
WHERE ou = 'Veluzia' AND indicator IN ('HTS_TST', 'TX_CURR', 'TX_PVLS_NUM')
  AND period IN (2019, 2021, 2026)"""

MATCHING_SUMMARY = BASE + "SELECT * FROM matching"

REPORTING_COUNTS = BASE + """,
s AS (SELECT * FROM matching WHERE ou = 'Veluzia' AND period IN (2023)),
st AS (SELECT count(DISTINCT period) AS np, max(period) AS mp FROM s),
ok AS (
  SELECT st.mp, st.np = 1 AND EXISTS (
    SELECT 1 FROM s WHERE s.reported_by = 'PEPFAR' AND s.period = st.mp) AS ok
  FROM st)
SELECT s.indicator, s.reported_by, max(ok.mp) AS period,
       coalesce(sum(s.site_count), 0) AS site_count,
       CASE WHEN s.reported_by = 'Both' THEN 'Facilities reporting to both MOH and PEPFAR'
            ELSE 'Facilities reporting to PEPFAR only' END AS site_type
FROM s, ok
WHERE ok.ok AND s.reported_by IN ('Both', 'PEPFAR')
GROUP BY s.indicator, s.reported_by"""

INDICATOR_TABLE = BASE + """
SELECT s.ou, s.indicator, o.ord, s.period,
  CASE WHEN s.period >= 2022 THEN s.has_mapping_result_data
       WHEN s.moh_total IS NULL AND s.has_disag_mapping IS NULL THEN NULL
       WHEN s.moh_total IS NULL AND s.has_disag_mapping = 'Coarse' THEN 'Mapping Coarse'
       WHEN s.moh_total IS NULL AND s.has_disag_mapping = 'Fine' THEN 'Mapping Fine'
       WHEN s.has_disag_mapping IS NULL OR s.has_disag_mapping = 'None' THEN 'No Mapping'
       WHEN s.has_disag_mapping = 'Fine' THEN 'Data Fine'
       WHEN s.has_disag_mapping = 'Coarse' THEN 'Data Coarse'
       ELSE s.has_mapping_result_data END AS mapping,
  s.pepfar_total, s.moh_total, s.moh_aligned, s.concordance
FROM summary s LEFT JOIN indicator_ord o ON s.indicator = o.indicator
WHERE NOT (s.indicator IN ('TX_PVLS_NUM', 'TX_PVLS_DEN') AND s.period < 2022)
ORDER BY s.ou, o.ord NULLS LAST, s.period"""

CONCORDANCE_TREND = BASE + f"""
SELECT ou, indicator, period, concordance, {_round('concordance * 100', 2)} AS concordance_pct
FROM summary WHERE concordance IS NOT NULL"""

TREND_BOUNDS = BASE + """
SELECT ou, min(period) AS min_period, max(period) AS max_period,
       floor(10 * min(concordance)) / 10 AS y_min
FROM summary GROUP BY ou"""

HISTORY_FACT_GAPS = BASE + """
SELECT ou, indicator, period,
       CASE WHEN moh_aligned IS NULL THEN 'history_only'
            WHEN has_results_data IS NULL THEN 'facts_only' ELSE 'matched' END AS status
FROM summary"""

CONCORDANCE_YOY_CHANGE = BASE + """
SELECT ou, indicator, period, concordance,
       lag(period) OVER w AS prev_period, lag(concordance) OVER w AS prev_concordance,
       concordance - lag(concordance) OVER w AS change
FROM summary WHERE concordance IS NOT NULL
WINDOW w AS (PARTITION BY ou, indicator ORDER BY period)"""

SCATTER_POINTS = BASE + "SELECT * FROM scatter"

QUADRANT_COUNTS = BASE + """
SELECT ou, indicator, quadrant, count(*) AS n_sites, quadrant = 'Q4' AS priority
FROM (
  SELECT *, CASE WHEN pepfar >= 100 AND unweighted_concordance >= 0.9 THEN 'Q1'
                 WHEN pepfar < 100 AND unweighted_concordance >= 0.9 THEN 'Q2'
                 WHEN pepfar < 100 AND unweighted_concordance < 0.9 THEN 'Q3'
                 ELSE 'Q4' END AS quadrant
  FROM scatter)
GROUP BY ou, indicator, quadrant"""

SCATTER_LABELS = BASE + """
SELECT facility_uid, indicator, period,
  'Facility: ' || facility || '<br>Indicator: ' || indicator || '<br>Period: ' || period::VARCHAR
  || '<br>PEPFAR Reported Total: ' || printf('%.0f', pepfar)
  || '<br>MOH Reported Total: ' || printf('%.0f', moh)
  || '<br>Unweighted Concordance: '
  || round((unweighted_concordance * 100)::DECIMAL(38, 10), 2)::DECIMAL(38, 2)::VARCHAR || '%'
    AS label,
  CASE WHEN pepfar > 0 THEN log10(pepfar) END AS log_pepfar
FROM scatter"""

SITE_TABLE = BASE + "SELECT * FROM site_rows"

SITE_TOP20 = BASE + """
SELECT ou, rank, facility_uid, facility_path, indicator, period, moh, pepfar, difference
FROM (
  SELECT *, row_number() OVER (PARTITION BY ou ORDER BY difference DESC NULLS LAST,
                               facility_uid, indicator, period)::INTEGER AS rank
  FROM site_rows)
WHERE rank <= 20"""

SITE_SEARCH = BASE + """
SELECT * FROM site_rows
WHERE strpos(lower(concat_ws(' ', facility_path, indicator, period::VARCHAR,
                             printf('%.0f', moh), printf('%.0f', pepfar),
                             printf('%.0f', difference))), 'health') > 0
  AND strpos(lower(concat_ws(' ', facility_path, indicator, period::VARCHAR,
                             printf('%.0f', moh), printf('%.0f', pepfar),
                             printf('%.0f', difference))), 'centre') > 0"""

PEPFAR_ONLY_SITES = BASE + """
SELECT c.ou, c.snu1, c.snu2, c.facility, c.facility_uid, c.indicator, c.period, c.pepfar, c.moh_id
FROM combined c
WHERE c.reported_by = 'PEPFAR' AND EXISTS (
  SELECT 1 FROM combined m
  WHERE m.reported_by IN ('Both', 'MOH') AND m.ou = c.ou AND m.indicator = c.indicator
    AND m.period = c.period)"""

FACILITY_DISCORDANCE_RANK = BASE + """
SELECT ou, indicator, period, facility_uid, absolute_difference, rank,
       CASE WHEN group_diff <> 0 THEN absolute_difference / group_diff END AS share
FROM (
  SELECT *, rank() OVER (PARTITION BY ou, indicator, period
                         ORDER BY absolute_difference DESC)::INTEGER AS rank,
         sum(absolute_difference) OVER (PARTITION BY ou, indicator, period) AS group_diff
  FROM combined WHERE reported_by = 'Both')
WHERE rank <= 10"""

PERSISTENT_DISCORDANT_SITES = BASE + f""",
b AS (
  SELECT facility_uid, indicator, ou, facility, period, {SIMILARITY} AS s,
         row_number() OVER (PARTITION BY facility_uid, indicator ORDER BY period DESC) AS rn,
         count(*) OVER (PARTITION BY facility_uid, indicator) AS n
  FROM combined WHERE reported_by = 'Both')
SELECT facility_uid, indicator, any_value(ou) AS ou, any_value(facility) AS facility,
       max(period) AS last_period, any_value(n) AS n_both_years, avg(s) AS mean_similarity
FROM b WHERE rn <= 3 AND n >= 3
GROUP BY facility_uid, indicator
HAVING bool_and(s < 0.9)"""

DASHBOARD = BASE + "SELECT * FROM dash"

DASHBOARD_BANDS = BASE + """
SELECT ou, indicator, period,
  CASE WHEN pct_results_supported >= 100 THEN 'over'
       WHEN pct_results_supported >= 0 THEN 'within' END AS results_band,
  CASE WHEN disaggregation IN ('Fine', 'Fine (65+)', 'Fine (50+)', 'Coarse', 'No Mapping')
       THEN disaggregation END AS disaggregation_level,
  CASE disaggregation WHEN 'Fine' THEN 1 WHEN 'Fine (65+)' THEN 2 WHEN 'Fine (50+)' THEN 3
       WHEN 'Coarse' THEN 4 WHEN 'No Mapping' THEN 5 END AS level_ord
FROM dash"""

CONCORDANCE_BY_SNU1 = BASE + """
SELECT ou_uid, any_value(ou) AS ou, snu1_uid, any_value(snu1) AS snu1, indicator, period,
       count(*) AS both_sites, sum(moh) AS moh_total, sum(pepfar) AS pepfar_total,
       CASE WHEN count(snu1_concordance) = count(*) THEN sum(snu1_concordance) END AS concordance
FROM combined WHERE reported_by = 'Both'
GROUP BY ou_uid, snu1_uid, indicator, period"""

CONCORDANCE_BY_SNU2 = BASE + """
SELECT ou_uid, any_value(ou) AS ou, snu1_uid, any_value(snu1) AS snu1, snu2_uid,
       any_value(snu2) AS snu2, indicator, period,
       count(*) AS both_sites, sum(moh) AS moh_total, sum(pepfar) AS pepfar_total,
       CASE WHEN count(snu2_concordance) = count(*) THEN sum(snu2_concordance) END AS concordance
FROM combined WHERE reported_by = 'Both'
GROUP BY ou_uid, snu1_uid, snu2_uid, indicator, period"""

CONCORDANCE_BY_EMR = BASE + """
SELECT ou, indicator, period, emr_present, count(*) AS both_sites, sum(pepfar) AS pepfar_total,
       CASE WHEN count(emr_concordance) = count(*) THEN sum(emr_concordance) END AS concordance
FROM combined WHERE reported_by = 'Both'
GROUP BY ou, indicator, period, emr_present"""

CONCORDANCE_ROLLUP = BASE + f"""
SELECT CASE WHEN GROUPING(snu2_uid) = 0 THEN 'snu2' WHEN GROUPING(snu1_uid) = 0 THEN 'snu1'
            WHEN GROUPING(ou_uid) = 0 THEN 'ou' ELSE 'all' END AS level,
       ou_uid, snu1_uid, snu2_uid, indicator, period, count(*) AS both_sites,
       sum(pepfar) AS pepfar_total, sum(moh) AS moh_total,
       CASE WHEN sum(pepfar) <> 0 THEN sum(pepfar * {SIMILARITY}) / sum(pepfar) END AS concordance
FROM combined WHERE reported_by = 'Both'
GROUP BY GROUPING SETS ((ou_uid, snu1_uid, snu2_uid, indicator, period),
                        (ou_uid, snu1_uid, indicator, period), (ou_uid, indicator, period),
                        (indicator, period))"""

MOH_COVERAGE_BY_SNU2 = BASE + """
SELECT ou_uid, any_value(ou) AS ou, snu1_uid, snu2_uid, any_value(snu2) AS snu2, indicator,
       period,
       count(DISTINCT facility_uid) FILTER (WHERE reported_by IN ('Both', 'PEPFAR')) AS pepfar_sites,
       count(DISTINCT facility_uid) FILTER (WHERE reported_by = 'Both') AS both_sites,
       count(DISTINCT facility_uid) FILTER (WHERE reported_by = 'MOH') AS moh_only_sites,
       CASE WHEN count(DISTINCT facility_uid) FILTER (WHERE reported_by IN ('Both', 'PEPFAR')) > 0
            THEN count(DISTINCT facility_uid) FILTER (WHERE reported_by = 'Both')
                 / count(DISTINCT facility_uid) FILTER (WHERE reported_by IN ('Both', 'PEPFAR'))
       END AS coverage
FROM combined GROUP BY ou_uid, snu1_uid, snu2_uid, indicator, period"""

WEIGHT_SUM_CHECK = BASE + """,
parts AS (
  SELECT 'ou' AS level, ou_uid, indicator, period, NULL::VARCHAR AS group_value,
         count(*) AS n_both, sum(ou_weighting) AS weight_sum
  FROM weighted WHERE reported_by = 'Both' GROUP BY ou_uid, indicator, period
  UNION ALL
  SELECT 'snu1', ou_uid, indicator, period, snu1_uid, count(*), sum(snu1_weighting)
  FROM weighted WHERE reported_by = 'Both' GROUP BY ou_uid, snu1_uid, indicator, period
  UNION ALL
  SELECT 'snu2', ou_uid, indicator, period, snu1_uid || '/' || snu2_uid, count(*),
         sum(snu2_weighting)
  FROM weighted WHERE reported_by = 'Both' GROUP BY ou_uid, snu1_uid, snu2_uid, indicator, period
  UNION ALL
  SELECT 'emr', ou_uid, indicator, period, CAST(emr_present AS VARCHAR), count(*),
         sum(emr_weighting)
  FROM weighted WHERE reported_by = 'Both' GROUP BY ou_uid, emr_present, indicator, period)
SELECT *, weight_sum IS NULL OR abs(weight_sum - 1) <= 1e-9 AS ok FROM parts"""

PIVOT_SUM = BASE + """,
cells AS (
  SELECT ou, indicator, period, coalesce(sum(ou_concordance), 0) AS v
  FROM combined GROUP BY ou, indicator, period)
SELECT ou, indicator,
  """ + ",\n  ".join(f"max(CASE WHEN period = {y} THEN v END) AS p_{y}" for y in range(2018, 2027)) + """
FROM cells GROUP BY ou, indicator"""

PIVOT_TOTALS = BASE + "SELECT * FROM totals"

PIVOT_FRACTIONS = BASE + """
SELECT c.ou, c.indicator, c.period, c.value,
  CASE WHEN g.value <> 0 THEN c.value / g.value END AS frac_total,
  CASE WHEN r.value <> 0 THEN c.value / r.value END AS frac_row,
  CASE WHEN k.value <> 0 THEN c.value / k.value END AS frac_col
FROM totals c
JOIN totals g ON g.total_kind = 'grand' AND g.ou = c.ou
JOIN totals r ON r.total_kind = 'row' AND r.ou = c.ou AND r.indicator = c.indicator
JOIN totals k ON k.total_kind = 'column' AND k.ou = c.ou AND k.period = c.period
WHERE c.total_kind = 'cell'"""

PIVOT_STATS = BASE + """
SELECT ou, indicator, period, count(*) AS n_rows, count(ou_concordance) AS n_values,
       count(DISTINCT ou_concordance) AS n_distinct, avg(ou_concordance) AS mean,
       median(ou_concordance) AS median, var_samp(ou_concordance) AS var_samp,
       stddev_samp(ou_concordance) AS stddev_samp, min(ou_concordance) AS min_value,
       max(ou_concordance) AS max_value
FROM combined GROUP BY ou, indicator, period"""

NULL_IDS = BASE + """
SELECT f.facility_uid, f.ou AS level3, f.snu1 AS level4, f.snu2 AS level5,
       CASE WHEN f.snu3 IS NULL THEN f.facility ELSE f.snu3 END AS level6,
       CASE WHEN f.snu3 IS NULL THEN NULL ELSE f.facility END AS level7,
       CASE WHEN f.snu3 IS NULL THEN 6 ELSE 7 END AS facility_level,
       'MOH_ID' AS data_element, 'default' AS disagg, NULL::VARCHAR AS value
FROM flat f LEFT JOIN attrs a ON f.facility_uid = a.facility_uid
WHERE a.moh_id IS NULL"""

DUPLICATE_IDS = BASE + """,
j AS (
  SELECT f.ou, a.moh_id, f.facility_uid, f.facility
  FROM flat f JOIN attrs a ON f.facility_uid = a.facility_uid WHERE a.moh_id IS NOT NULL),
g AS (SELECT ou, moh_id, count(DISTINCT facility_uid) AS n_sites FROM j GROUP BY ou, moh_id
      HAVING count(DISTINCT facility_uid) > 1)
SELECT j.ou AS country_name, j.moh_id, j.facility_uid, j.facility, g.n_sites,
       NULL::VARCHAR AS note
FROM j JOIN g ON j.ou = g.ou AND j.moh_id = g.moh_id"""

COORDINATE_CHECKS = BASE + """
SELECT facility_uid, moh_id, longitude, latitude,
  CASE WHEN longitude IS NULL OR latitude IS NULL THEN 'missing'
       WHEN longitude = 0 AND latitude = 0 THEN 'zero'
       ELSE 'out_of_range' END AS reason
FROM attrs
WHERE longitude IS NULL OR latitude IS NULL OR (longitude = 0 AND latitude = 0)
   OR longitude < -180 OR longitude > 180 OR latitude < -90 OR latitude > 90"""

REFERENTIAL_INTEGRITY = BASE + """,
d AS (SELECT DISTINCT * FROM indicator_values),
bad AS (
  SELECT 'facility_uid' AS check_name, facility_uid AS unknown_value, period FROM d
  WHERE facility_uid NOT IN (SELECT facility_uid FROM facilities)
  UNION ALL
  SELECT 'de_uid', de_uid, period FROM d WHERE de_uid NOT IN (SELECT de_uid FROM data_elements)
  UNION ALL
  SELECT 'coc_uid', coc_uid, period FROM d
  WHERE coc_uid NOT IN (SELECT coc_uid FROM category_combos)
  UNION ALL
  SELECT 'ou_uid', ou_uid, period FROM d WHERE ou_uid NOT IN (SELECT ou_uid FROM countries))
SELECT check_name, unknown_value, count(*) AS n_rows, min(period) AS min_period,
       max(period) AS max_period
FROM bad GROUP BY check_name, unknown_value"""

VALUE_REVISION_AUDIT = BASE + """,
d AS (SELECT DISTINCT * FROM indicator_values),
o AS (
  SELECT *,
    row_number() OVER (PARTITION BY facility_uid, de_uid, coc_uid, period
                       ORDER BY last_updated, value NULLS FIRST) AS rf,
    row_number() OVER (PARTITION BY facility_uid, de_uid, coc_uid, period
                       ORDER BY last_updated DESC, value DESC NULLS LAST) AS rl,
    count(*) OVER (PARTITION BY facility_uid, de_uid, coc_uid, period) AS n
  FROM d)
SELECT facility_uid, de_uid, coc_uid, period, any_value(n) AS n_rows,
  max(CASE WHEN rf = 1 THEN value END) AS first_value,
  max(CASE WHEN rf = 1 THEN last_updated END) AS first_updated,
  max(CASE WHEN rl = 1 THEN value END) AS current_value,
  max(CASE WHEN rl = 1 THEN last_updated END) AS current_updated,
  max(CASE WHEN rl = 1 THEN value END) IS NULL AS deleted,
  max(CASE WHEN rf = 1 THEN value END) IS DISTINCT FROM max(CASE WHEN rl = 1 THEN value END)
    AS changed
FROM o WHERE n >= 2
GROUP BY facility_uid, de_uid, coc_uid, period"""

LATE_FLAG = ("epoch_us(last_updated) - ((make_date(period, 9, 30) - DATE '1970-01-01' + 1)"
             " * 86400000000 - 1) > 365 * 86400000000")

LATE_REPORTING_SUMMARY = BASE + f"""
SELECT ou_uid, period, source, count(*) AS n_values,
       count(*) FILTER (WHERE {LATE_FLAG}) AS n_late,
       count(*) FILTER (WHERE {LATE_FLAG}) / count(*) AS late_share
FROM clean GROUP BY ou_uid, period, source"""

DATA_LAST_UPDATED = BASE + """
SELECT ou_uid, min(last_updated) AS first_updated, max(last_updated) AS last_updated,
       count(*) AS n_values, count(DISTINCT facility_uid) AS n_facilities
FROM clean GROUP BY ROLLUP (ou_uid)"""

COUNTRY_DATA_AVAILABILITY = BASE + """,
fc AS (SELECT ou_uid, count(*) AS n FROM combined GROUP BY ou_uid),
ec AS (SELECT f.ou_uid, count(*) AS n FROM emr e JOIN flat f USING (facility_uid) GROUP BY 1)
SELECT c.ou_uid, c.ou_name, coalesce(fc.n, 0) AS n_fact_rows, coalesce(ec.n, 0) AS n_emr_rows,
       coalesce(fc.n, 0) > 0 OR coalesce(ec.n, 0) > 0 AS has_data,
       CASE WHEN NOT (coalesce(fc.n, 0) > 0 OR coalesce(ec.n, 0) > 0)
            THEN 'Sorry, I could not find any data for you!' END AS message
FROM countries c LEFT JOIN fc ON c.ou_uid = fc.ou_uid LEFT JOIN ec ON c.ou_uid = ec.ou_uid"""

USER_GRANTS = """,
u AS (SELECT DISTINCT user_id, unnest(user_orgunits) AS unit FROM users),
root AS (SELECT uid FROM org_units WHERE level = 1),
grants AS (
  SELECT u.user_id, c.ou_uid, c.ou_name, false AS via_global
  FROM u JOIN countries c ON u.unit = c.ou_uid
  UNION ALL
  SELECT u.user_id, c.ou_uid, c.ou_name, true
  FROM u JOIN root ON u.unit = root.uid CROSS JOIN countries c),
user_ous AS (
  SELECT user_id, ou_uid, any_value(ou_name) AS ou_name, bool_or(via_global) AS via_global
  FROM grants GROUP BY user_id, ou_uid),
auth AS (
  SELECT user_id,
    coalesce(list_has_any(user_groups, ['GxTq5yb5na4', 'HCBj4uTyMlE']), false)
    OR coalesce(list_contains(user_roles, 'Nlhejn6epaj'), false) AS authorized
  FROM users)
"""

USER_OUS = BASE + USER_GRANTS + "SELECT user_id, ou_uid, ou_name FROM user_ous"

AUTHORIZED_USERS = BASE + USER_GRANTS + "SELECT user_id, authorized FROM auth"

AUTHORIZED_COUNTRY_ACCESS = BASE + USER_GRANTS + """
SELECT c.ou_uid, c.ou_name, count(DISTINCT g.user_id) AS n_users,
       count(DISTINCT CASE WHEN g.via_global THEN g.user_id END) AS n_global
FROM countries c
LEFT JOIN (SELECT uo.* FROM user_ous uo JOIN auth a ON uo.user_id = a.user_id
           WHERE a.authorized) g ON c.ou_uid = g.ou_uid
GROUP BY c.ou_uid, c.ou_name"""

ORG_UNIT_ANCESTORS = BASE + """,
nodes AS (
  SELECT uid, parent_uid FROM org_units
  UNION ALL SELECT facility_uid, parent_uid FROM facilities),
up AS (
  SELECT n.uid, o.uid AS ancestor_uid, o.level AS ancestor_level, o.parent_uid, 1 AS depth
  FROM nodes n JOIN org_units o ON n.parent_uid = o.uid
  UNION ALL
  SELECT up.uid, o.uid, o.level, o.parent_uid, up.depth + 1
  FROM up JOIN org_units o ON up.parent_uid = o.uid
  WHERE up.depth < 30)
SELECT uid, ancestor_uid, ancestor_level, depth FROM up"""

EXPORT_ROWS = BASE + """
SELECT ou, facility_uid, indicator, period, moh, pepfar, reported_by,
  CASE WHEN snu3 IS NULL
       THEN concat_ws('/', coalesce(ou, 'NA'), coalesce(snu1, 'NA'), coalesce(snu2, 'NA'),
                      coalesce(facility, 'NA'))
       ELSE concat_ws('/', coalesce(ou, 'NA'), coalesce(snu1, 'NA'), coalesce(snu2, 'NA'),
                      coalesce(snu3, 'NA'), coalesce(facility, 'NA')) END AS facility_hierarchy,
  pepfar - moh AS difference
FROM combined"""

# Incremental and streaming jobs end in the same tables as a full rebuild.
UPSERT_INDICATOR_VALUES = INGEST_INDICATOR_VALUES

STREAM_LATEST_VALUES = INGEST_INDICATOR_VALUES

REFRESH_COMBINED_INCREMENTAL = BASE + """
SELECT ou, ou_uid, facility_uid, indicator, period, moh, pepfar, reported_by, ou_weighting,
       ou_concordance, snu1_concordance, snu2_concordance, emr_concordance, absolute_difference
FROM combined"""

STREAM_COUNTRY_CONCORDANCE = BASE + """
SELECT ou, indicator, period, moh_total, pepfar_total, moh_aligned, concordance
FROM summary WHERE moh_aligned IS NOT NULL"""

STREAM_LATE_ARRIVALS = BASE + f""",
d AS (SELECT DISTINCT * FROM indicator_values)
SELECT date_trunc('month', (epoch_us(last_updated) // 86400000000) * INTERVAL 1 DAY
                            + DATE '1970-01-01')::DATE AS arrival_month,
       ou_uid, count(*) AS n_rows, count(*) FILTER (WHERE {LATE_FLAG}) AS n_late
FROM d GROUP BY 1, 2"""

EXPORT_ROUNDTRIP = EXPORT_ROWS

RAW_EXPORT_CSV = BASE + """
SELECT ou, '20270101_120000_' || ou || '_raw_data.csv' AS file_name, count(*) AS n_rows
FROM combined GROUP BY ou"""

PIVOT_EXPORT_CSV = BASE + """
SELECT ou, ou || ' _pivot_data.csv' AS file_name, count(DISTINCT indicator) + 2 AS n_lines
FROM combined GROUP BY ou"""

EMR_CONCORDANCE_GAP = BASE + f"""
SELECT ou, indicator, period, emr_sites, non_emr_sites, emr_c AS emr_concordance,
       non_emr_c AS non_emr_concordance, emr_c - non_emr_c AS gap FROM (
  SELECT ou, indicator, period,
    count(*) FILTER (WHERE emr_present) AS emr_sites,
    count(*) FILTER (WHERE NOT emr_present) AS non_emr_sites,
    CASE WHEN sum(pepfar) FILTER (WHERE emr_present) <> 0
         THEN sum(pepfar * {SIMILARITY}) FILTER (WHERE emr_present)
              / sum(pepfar) FILTER (WHERE emr_present) END AS emr_c,
    CASE WHEN sum(pepfar) FILTER (WHERE NOT emr_present) <> 0
         THEN sum(pepfar * {SIMILARITY}) FILTER (WHERE NOT emr_present)
              / sum(pepfar) FILTER (WHERE NOT emr_present) END AS non_emr_c
  FROM combined WHERE reported_by = 'Both'
  GROUP BY ou, indicator, period)"""

CONCORDANCE_BY_DISAGGREGATE = BASE + f""",
d AS (
  SELECT facility_uid, indicator, period, coc_uid, any_value(cc.coc_name) AS coc_name,
         max(CASE WHEN source = 'MOH' THEN value END) AS moh,
         max(CASE WHEN source = 'PEPFAR' THEN value END) AS pepfar
  FROM clean LEFT JOIN category_combos cc USING (coc_uid)
  GROUP BY facility_uid, indicator, period, coc_uid)
SELECT f.ou_uid, any_value(f.ou) AS ou, d.indicator, d.period, d.coc_uid,
       any_value(d.coc_name) AS coc_name, count(*) AS both_sites, sum(pepfar) AS pepfar_total,
       sum(moh) AS moh_total,
       CASE WHEN sum(pepfar) <> 0 THEN sum(pepfar * {SIMILARITY}) / sum(pepfar) END
         AS concordance
FROM d JOIN flat f ON d.facility_uid = f.facility_uid
WHERE d.moh IS NOT NULL AND d.pepfar IS NOT NULL
GROUP BY f.ou_uid, d.indicator, d.period, d.coc_uid"""
