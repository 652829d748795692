WITH j AS (SELECT * FROM {{scored_hours}} WHERE NOT isnan(score)),
steps AS (SELECT i, i::DOUBLE / 200 AS t FROM range(10, 191) r(i)),
costs AS (
  SELECT experiment, fold, i, t, count(*) FILTER (y = 1 AND score < t) AS missed, count(*) FILTER (y = 0 AND score >= t) AS false_alarms
  FROM j, steps GROUP BY ALL
),
elsewhere AS (
  SELECT a.experiment, a.fold, b.i, sum(10 * b.missed + b.false_alarms) AS cost
  FROM (SELECT DISTINCT experiment, fold FROM j) a JOIN costs b ON a.experiment = b.experiment AND a.fold <> b.fold GROUP BY ALL
),
chosen AS (SELECT experiment, fold, i FROM elsewhere QUALIFY row_number() OVER (PARTITION BY experiment, fold ORDER BY cost, i) = 1),
unseen AS (
  SELECT experiment, sum(missed)::BIGINT AS missed, sum(false_alarms)::BIGINT AS false_alarms
  FROM chosen JOIN costs USING (experiment, fold, i) GROUP BY ALL
),
overall AS (
  SELECT experiment, t FROM costs GROUP BY experiment, i, t
  QUALIFY row_number() OVER (PARTITION BY experiment ORDER BY sum(10 * missed + false_alarms), i) = 1
),
sizes AS (SELECT experiment, count(*) AS n, 10 * count(*) FILTER (y = 1) AS never, count(*) FILTER (y = 0) AS always FROM j GROUP BY ALL)
SELECT experiment, t AS threshold, n AS rows, missed, false_alarms, 10 * missed + false_alarms AS cost,
  never AS cost_never_alarming, always AS cost_always_alarming
FROM overall JOIN sizes USING (experiment) LEFT JOIN unseen USING (experiment)
