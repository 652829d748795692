-- Per text column of the raw readings: null, blank, unparsed and parsed cells, and repeated rows.
WITH src AS (SELECT date, iron_feed_pct, silica_feed_pct, starch_flow, amina_flow, ore_pulp_flow, ore_pulp_ph, ore_pulp_density, air_flow_c01, air_flow_c02, air_flow_c03, air_flow_c04, air_flow_c05, air_flow_c06, air_flow_c07, level_c01, level_c02, level_c03, level_c04, level_c05, level_c06, level_c07, iron_conc_pct, silica_conc_pct FROM flotation_readings),
cells AS (SELECT * FROM src UNPIVOT INCLUDE NULLS (cell FOR "column" IN (date, iron_feed_pct, silica_feed_pct, starch_flow, amina_flow, ore_pulp_flow, ore_pulp_ph, ore_pulp_density, air_flow_c01, air_flow_c02, air_flow_c03, air_flow_c04, air_flow_c05, air_flow_c06, air_flow_c07, level_c01, level_c02, level_c03, level_c04, level_c05, level_c06, level_c07, iron_conc_pct, silica_conc_pct))),
classified AS (
  SELECT "column", cell,
         CASE WHEN cell IS NULL THEN 'null' WHEN trim(cell, ' ') = '' THEN 'blank'
              WHEN "column" = 'date' AND (regexp_full_match(cell, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(cell, '%Y-%m-%d %H:%M:%S') IS NOT NULL) THEN 'parsed'
              WHEN "column" <> 'date' AND (regexp_full_match(replace(trim(cell, ' '), ',', '.'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(replace(trim(cell, ' '), ',', '.') AS DOUBLE) IS NOT NULL) THEN 'parsed' ELSE 'unparsed' END AS kind
  FROM cells
),
rep AS (SELECT (SELECT count(*) FROM flotation_readings) - (SELECT count(*) FROM (SELECT DISTINCT * FROM flotation_readings)) AS repeated_rows)
SELECT "column", count(*) AS total, count(*) FILTER (WHERE kind = 'null') AS null_cells,
       count(*) FILTER (WHERE kind = 'blank') AS blank_cells, count(*) FILTER (WHERE kind = 'unparsed') AS unparsed_cells,
       count(*) FILTER (WHERE kind = 'parsed') AS parsed_cells, any_value(repeated_rows) AS repeated_rows
FROM classified CROSS JOIN rep GROUP BY "column"
