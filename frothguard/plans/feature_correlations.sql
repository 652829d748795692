-- Pairwise-complete Pearson correlations of features, target and label.
WITH m AS {{modelling_table}},
keyed AS (SELECT row_number() OVER () AS rid, CAST(iron_feed_pct AS DOUBLE) AS iron_feed_pct, CAST(silica_feed_pct AS DOUBLE) AS silica_feed_pct, CAST(starch_flow AS DOUBLE) AS starch_flow, CAST(amina_flow AS DOUBLE) AS amina_flow, CAST(ore_pulp_flow AS DOUBLE) AS ore_pulp_flow, CAST(ore_pulp_ph AS DOUBLE) AS ore_pulp_ph, CAST(ore_pulp_density AS DOUBLE) AS ore_pulp_density, CAST(air_flow_c01 AS DOUBLE) AS air_flow_c01, CAST(air_flow_c02 AS DOUBLE) AS air_flow_c02, CAST(air_flow_c03 AS DOUBLE) AS air_flow_c03, CAST(air_flow_c04 AS DOUBLE) AS air_flow_c04, CAST(air_flow_c05 AS DOUBLE) AS air_flow_c05, CAST(air_flow_c06 AS DOUBLE) AS air_flow_c06, CAST(air_flow_c07 AS DOUBLE) AS air_flow_c07, CAST(level_c01 AS DOUBLE) AS level_c01, CAST(level_c02 AS DOUBLE) AS level_c02, CAST(level_c03 AS DOUBLE) AS level_c03, CAST(level_c04 AS DOUBLE) AS level_c04, CAST(level_c05 AS DOUBLE) AS level_c05, CAST(level_c06 AS DOUBLE) AS level_c06, CAST(level_c07 AS DOUBLE) AS level_c07, CAST(iron_feed_pct__std AS DOUBLE) AS iron_feed_pct__std, CAST(silica_feed_pct__std AS DOUBLE) AS silica_feed_pct__std, CAST(starch_flow__std AS DOUBLE) AS starch_flow__std, CAST(amina_flow__std AS DOUBLE) AS amina_flow__std, CAST(ore_pulp_flow__std AS DOUBLE) AS ore_pulp_flow__std, CAST(ore_pulp_ph__std AS DOUBLE) AS ore_pulp_ph__std, CAST(ore_pulp_density__std AS DOUBLE) AS ore_pulp_density__std, CAST(air_flow_c01__std AS DOUBLE) AS air_flow_c01__std, CAST(air_flow_c02__std AS DOUBLE) AS air_flow_c02__std, CAST(air_flow_c03__std AS DOUBLE) AS air_flow_c03__std, CAST(air_flow_c04__std AS DOUBLE) AS air_flow_c04__std, CAST(air_flow_c05__std AS DOUBLE) AS air_flow_c05__std, CAST(air_flow_c06__std AS DOUBLE) AS air_flow_c06__std, CAST(air_flow_c07__std AS DOUBLE) AS air_flow_c07__std, CAST(level_c01__std AS DOUBLE) AS level_c01__std, CAST(level_c02__std AS DOUBLE) AS level_c02__std, CAST(level_c03__std AS DOUBLE) AS level_c03__std, CAST(level_c04__std AS DOUBLE) AS level_c04__std, CAST(level_c05__std AS DOUBLE) AS level_c05__std, CAST(level_c06__std AS DOUBLE) AS level_c06__std, CAST(level_c07__std AS DOUBLE) AS level_c07__std, CAST(rows_per_timestamp AS DOUBLE) AS rows_per_timestamp, CAST(hour AS DOUBLE) AS hour, CAST(dayofweek AS DOUBLE) AS dayofweek, CAST(day AS DOUBLE) AS day, CAST(month AS DOUBLE) AS month, CAST(elapsed_hours AS DOUBLE) AS elapsed_hours, CAST(silica_conc_pct AS DOUBLE) AS silica_conc_pct, CAST(high_silica_risk AS DOUBLE) AS high_silica_risk FROM m),
cells AS (UNPIVOT keyed ON iron_feed_pct, silica_feed_pct, starch_flow, amina_flow, ore_pulp_flow, ore_pulp_ph, ore_pulp_density, air_flow_c01, air_flow_c02, air_flow_c03, air_flow_c04, air_flow_c05, air_flow_c06, air_flow_c07, level_c01, level_c02, level_c03, level_c04, level_c05, level_c06, level_c07, iron_feed_pct__std, silica_feed_pct__std, starch_flow__std, amina_flow__std, ore_pulp_flow__std, ore_pulp_ph__std, ore_pulp_density__std, air_flow_c01__std, air_flow_c02__std, air_flow_c03__std, air_flow_c04__std, air_flow_c05__std, air_flow_c06__std, air_flow_c07__std, level_c01__std, level_c02__std, level_c03__std, level_c04__std, level_c05__std, level_c06__std, level_c07__std, rows_per_timestamp, hour, dayofweek, day, month, elapsed_hours, silica_conc_pct, high_silica_risk INTO NAME col VALUE value),
allnames AS (SELECT * FROM (VALUES ('iron_feed_pct'), ('silica_feed_pct'), ('starch_flow'), ('amina_flow'), ('ore_pulp_flow'), ('ore_pulp_ph'), ('ore_pulp_density'), ('air_flow_c01'), ('air_flow_c02'), ('air_flow_c03'), ('air_flow_c04'), ('air_flow_c05'), ('air_flow_c06'), ('air_flow_c07'), ('level_c01'), ('level_c02'), ('level_c03'), ('level_c04'), ('level_c05'), ('level_c06'), ('level_c07'), ('iron_feed_pct__std'), ('silica_feed_pct__std'), ('starch_flow__std'), ('amina_flow__std'), ('ore_pulp_flow__std'), ('ore_pulp_ph__std'), ('ore_pulp_density__std'), ('air_flow_c01__std'), ('air_flow_c02__std'), ('air_flow_c03__std'), ('air_flow_c04__std'), ('air_flow_c05__std'), ('air_flow_c06__std'), ('air_flow_c07__std'), ('level_c01__std'), ('level_c02__std'), ('level_c03__std'), ('level_c04__std'), ('level_c05__std'), ('level_c06__std'), ('level_c07__std'), ('rows_per_timestamp'), ('hour'), ('dayofweek'), ('day'), ('month'), ('elapsed_hours'), ('silica_conc_pct'), ('high_silica_risk')) AS t(col)),
pairs AS (
  SELECT a.col AS col_a, b.col AS col_b, regr_count(b.value, a.value) AS n,
         regr_sxx(b.value, a.value) AS sxx, regr_syy(b.value, a.value) AS syy, regr_sxy(b.value, a.value) AS sxy
  FROM cells a JOIN cells b USING (rid) GROUP BY a.col, b.col
)
SELECT x.col AS col_a, y.col AS col_b, CAST(coalesce(n, 0) AS BIGINT) AS pairs,
       CASE WHEN n >= 2 AND sxx > 1e-12 * (1 + abs(sxx)) AND syy > 1e-12 * (1 + abs(syy))
            THEN CASE WHEN x.col = y.col THEN 1.0 ELSE sxy / sqrt(sxx * syy) END END AS corr
FROM allnames x CROSS JOIN allnames y LEFT JOIN pairs ON pairs.col_a = x.col AND pairs.col_b = y.col
