-- Hourly modelling table: distinct raw rows, readable hours, per circuit-hour
-- means, population spreads, sample count, calendar parts and risk label.
WITH typed AS (
  SELECT circuit_id,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d %H:%M:%S') END AS date,
         CASE WHEN regexp_full_match(replace(trim(iron_feed_pct, ' '), ',', '.'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(trim(iron_feed_pct, ' '), ',', '.') AS DOUBLE) END AS iron_feed_pct,
         CASE WHEN regexp_full_match(replace(trim(silica_feed_pct, ' '), ',', '.'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(trim(silica_feed_pct, ' '), ',', '.') AS DOUBLE) END AS silica_feed_pct,
         CASE WHEN regexp_full_match(replace(trim(starch_flow, ' '), ',', '.'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(trim(starch_flow, ' '), ',', '.') AS DOUBLE) END AS starch_flow,
         CASE WHEN regexp_full_match(replace(trim(amina_flow, ' '), ',', '.'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(trim(amina_flow, ' '), ',', '.') AS DOUBLE) END AS amina_flow,
         CASE WHEN regexp_full_match(replace(trim(ore_pulp_flow, ' '), ',', '.'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(trim(ore_pulp_flow, ' '), ',', '.') AS DOUBLE) END AS ore_pulp_flow,
         CASE WHEN regexp_full_match(replace(trim(ore_pulp_ph, ' '), ',', '.'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(trim(ore_pulp_ph, ' '), ',', '.') AS DOUBLE) END AS ore_pulp_ph,
         CASE WHEN regexp_full_match(replace(trim(ore_pulp_density, ' '), ',', '.'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(trim(ore_pulp_density, ' '), ',', '.') AS DOUBLE) END AS ore_pulp_density,
         CASE WHEN regexp_full_match(replace(trim(air_flow_c01, ' '), ',', '.'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(trim(air_flow_c01, ' '), ',', '.') AS DOUBLE) END AS air_flow_c01,
         CASE WHEN regexp_full_match(replace(trim(air_flow_c02, ' '), ',', '.'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(trim(air_flow_c02, ' '), ',', '.') AS DOUBLE) END AS air_flow_c02,
         CASE WHEN regexp_full_match(replace(trim(air_flow_c03, ' '), ',', '.'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(trim(air_flow_c03, ' '), ',', '.') AS DOUBLE) END AS air_flow_c03,
         CASE WHEN regexp_full_match(replace(trim(air_flow_c04, ' '), ',', '.'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(trim(air_flow_c04, ' '), ',', '.') AS DOUBLE) END AS air_flow_c04,
         CASE WHEN regexp_full_match(replace(trim(air_flow_c05, ' '), ',', '.'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(trim(air_flow_c05, ' '), ',', '.') AS DOUBLE) END AS air_flow_c05,
         CASE WHEN regexp_full_match(replace(trim(air_flow_c06, ' '), ',', '.'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(trim(air_flow_c06, ' '), ',', '.') AS DOUBLE) END AS air_flow_c06,
         CASE WHEN regexp_full_match(replace(trim(air_flow_c07, ' '), ',', '.'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(trim(air_flow_c07, ' '), ',', '.') AS DOUBLE) END AS air_flow_c07,
         CASE WHEN regexp_full_match(replace(trim(level_c01, ' '), ',', '.'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(trim(level_c01, ' '), ',', '.') AS DOUBLE) END AS level_c01,
         CASE WHEN regexp_full_match(replace(trim(level_c02, ' '), ',', '.'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(trim(level_c02, ' '), ',', '.') AS DOUBLE) END AS level_c02,
         CASE WHEN regexp_full_match(replace(trim(level_c03, ' '), ',', '.'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(trim(level_c03, ' '), ',', '.') AS DOUBLE) END AS level_c03,
         CASE WHEN regexp_full_match(replace(trim(level_c04, ' '), ',', '.'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(trim(level_c04, ' '), ',', '.') AS DOUBLE) END AS level_c04,
         CASE WHEN regexp_full_match(replace(trim(level_c05, ' '), ',', '.'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(trim(level_c05, ' '), ',', '.') AS DOUBLE) END AS level_c05,
         CASE WHEN regexp_full_match(replace(trim(level_c06, ' '), ',', '.'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(trim(level_c06, ' '), ',', '.') AS DOUBLE) END AS level_c06,
         CASE WHEN regexp_full_match(replace(trim(level_c07, ' '), ',', '.'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(trim(level_c07, ' '), ',', '.') AS DOUBLE) END AS level_c07,
         CASE WHEN regexp_full_match(replace(trim(iron_conc_pct, ' '), ',', '.'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(trim(iron_conc_pct, ' '), ',', '.') AS DOUBLE) END AS iron_conc_pct,
         CASE WHEN regexp_full_match(replace(trim(silica_conc_pct, ' '), ',', '.'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(trim(silica_conc_pct, ' '), ',', '.') AS DOUBLE) END AS silica_conc_pct
  FROM (SELECT DISTINCT * FROM flotation_readings)
),
hours AS (
  SELECT circuit_id, date,
         avg(iron_feed_pct) AS iron_feed_pct,
         avg(silica_feed_pct) AS silica_feed_pct,
         avg(starch_flow) AS starch_flow,
         avg(amina_flow) AS amina_flow,
         avg(ore_pulp_flow) AS ore_pulp_flow,
         avg(ore_pulp_ph) AS ore_pulp_ph,
         avg(ore_pulp_density) AS ore_pulp_density,
         avg(air_flow_c01) AS air_flow_c01,
         avg(air_flow_c02) AS air_flow_c02,
         avg(air_flow_c03) AS air_flow_c03,
         avg(air_flow_c04) AS air_flow_c04,
         avg(air_flow_c05) AS air_flow_c05,
         avg(air_flow_c06) AS air_flow_c06,
         avg(air_flow_c07) AS air_flow_c07,
         avg(level_c01) AS level_c01,
         avg(level_c02) AS level_c02,
         avg(level_c03) AS level_c03,
         avg(level_c04) AS level_c04,
         avg(level_c05) AS level_c05,
         avg(level_c06) AS level_c06,
         avg(level_c07) AS level_c07,
         avg(iron_conc_pct) AS iron_conc_pct,
         avg(silica_conc_pct) AS silica_conc_pct,
         stddev_pop(iron_feed_pct) AS iron_feed_pct__std,
         stddev_pop(silica_feed_pct) AS silica_feed_pct__std,
         stddev_pop(starch_flow) AS starch_flow__std,
         stddev_pop(amina_flow) AS amina_flow__std,
         stddev_pop(ore_pulp_flow) AS ore_pulp_flow__std,
         stddev_pop(ore_pulp_ph) AS ore_pulp_ph__std,
         stddev_pop(ore_pulp_density) AS ore_pulp_density__std,
         stddev_pop(air_flow_c01) AS air_flow_c01__std,
         stddev_pop(air_flow_c02) AS air_flow_c02__std,
         stddev_pop(air_flow_c03) AS air_flow_c03__std,
         stddev_pop(air_flow_c04) AS air_flow_c04__std,
         stddev_pop(air_flow_c05) AS air_flow_c05__std,
         stddev_pop(air_flow_c06) AS air_flow_c06__std,
         stddev_pop(air_flow_c07) AS air_flow_c07__std,
         stddev_pop(level_c01) AS level_c01__std,
         stddev_pop(level_c02) AS level_c02__std,
         stddev_pop(level_c03) AS level_c03__std,
         stddev_pop(level_c04) AS level_c04__std,
         stddev_pop(level_c05) AS level_c05__std,
         stddev_pop(level_c06) AS level_c06__std,
         stddev_pop(level_c07) AS level_c07__std,
         count(*) AS rows_per_timestamp
  FROM typed
  WHERE date IS NOT NULL
  GROUP BY circuit_id, date
)
SELECT hours.*,
       CAST(hour(date) AS INTEGER) AS hour,
       CAST(isodow(date) - 1 AS INTEGER) AS dayofweek,
       CAST(day(date) AS INTEGER) AS day,
       CAST(month(date) AS INTEGER) AS month,
       (epoch_us(date) - epoch_us(min(date) OVER ())) / 3.6e9 AS elapsed_hours,
       CASE WHEN silica_conc_pct >= 4.0 THEN 1 ELSE 0 END AS high_silica_risk
FROM hours
