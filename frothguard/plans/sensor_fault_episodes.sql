WITH readings AS (
  SELECT * EXCLUDE (batch_id, ingested_at, iron_feed_pct, silica_feed_pct, iron_conc_pct, silica_conc_pct)
  FROM (SELECT DISTINCT * FROM {{typed_readings}}) WHERE date IS NOT NULL
),
cells AS (SELECT * FROM readings UNPIVOT INCLUDE NULLS (v FOR signal IN (COLUMNS(* EXCLUDE (circuit_id, date))))),
means AS (SELECT circuit_id, signal, date, avg(v) AS mean, min(v) AS low, max(v) AS high FROM cells GROUP BY ALL),
hours AS (SELECT *, row_number() OVER (PARTITION BY circuit_id, signal ORDER BY date) AS place FROM means),
usual AS (SELECT circuit_id, signal, avg(mean) AS level, stddev_pop(mean) AS spread FROM hours GROUP BY ALL),
marked AS (
  SELECT circuit_id, signal, date, mean, place, 'silent' AS kind, NULL AS held FROM hours WHERE mean IS NULL
  UNION ALL SELECT circuit_id, signal, date, mean, place, 'stuck', low FROM hours WHERE low = high
  UNION ALL SELECT circuit_id, signal, date, mean, place, 'outlier', NULL
  FROM hours JOIN usual USING (circuit_id, signal) WHERE spread >= 1e-9 AND abs(mean - level) >= 3 * spread
),
starts AS (
  SELECT *, (lag(place) OVER w IS DISTINCT FROM place - 1 OR lag(held) OVER w IS DISTINCT FROM held)::INT AS starting
  FROM marked WINDOW w AS (PARTITION BY circuit_id, signal, kind ORDER BY place)
),
runs AS (SELECT *, sum(starting) OVER (PARTITION BY circuit_id, signal, kind ORDER BY place) AS run FROM starts)
SELECT circuit_id, signal, kind, min(date) AS start_date, max(date) AS end_date, count(*) AS hours, avg(mean) AS value
FROM runs GROUP BY circuit_id, signal, kind, run HAVING kind <> 'stuck' OR count(*) >= 3
