WITH hours AS (
  SELECT * EXCLUDE (circuit_id, date, hour, dayofweek, day, month, elapsed_hours, high_silica_risk), date_trunc('month', date)::TIMESTAMP AS start
  FROM {{modelling_table}}
),
typed AS (SELECT start, COLUMNS(* EXCLUDE (start))::DOUBLE FROM hours),
cells AS (SELECT start, name, round(v, 9) AS v FROM typed UNPIVOT INCLUDE NULLS (v FOR name IN (COLUMNS(* EXCLUDE (start))))),
periods AS (SELECT DISTINCT start AS period FROM hours WHERE start > (SELECT min(start) FROM hours)),
sides AS (SELECT name, period, start = period AS own, v FROM cells JOIN periods ON start <= period),
summary AS (
  SELECT name, period, count(v) FILTER (NOT own) AS earlier_count, count(v) FILTER (own) AS own_count,
    1 - earlier_count / count(*) FILTER (NOT own) AS earlier_missing, 1 - own_count / count(*) FILTER (own) AS own_missing,
    median(v) FILTER (NOT own) AS earlier_median, median(v) FILTER (own) AS own_median
  FROM sides GROUP BY ALL
),
shares AS (
  SELECT name, period, count(*) FILTER (NOT own) OVER w AS earlier_below, count(*) FILTER (own) OVER w AS own_below
  FROM sides WHERE v IS NOT NULL WINDOW w AS (PARTITION BY name, period ORDER BY v RANGE UNBOUNDED PRECEDING)
),
distances AS (
  SELECT name, period, max(abs(earlier_below / earlier_count - own_below / own_count)) AS distance
  FROM shares JOIN summary USING (name, period) WHERE earlier_count > 0 AND own_count > 0 GROUP BY ALL
)
SELECT name AS column, period AS period_start, earlier_count, own_count AS count, earlier_missing AS earlier_missing_rate,
  own_missing AS missing_rate, earlier_median, own_median AS median, distance
FROM summary LEFT JOIN distances USING (name, period)
