-- Per experiment and fold at 0.5, and a pooled fold 0 at the best-F1 grid threshold.
WITH j AS {{scored_hours}},
grid AS (SELECT i, 0.05::DOUBLE + i * 0.9::DOUBLE / 180 AS t FROM range(0, 181) r(i)),
sweep AS (
  SELECT experiment, i, t,
         count(*) FILTER (WHERE y = 1 AND score >= t) AS tp,
         count(*) FILTER (WHERE y = 0 AND score >= t) AS fp,
         count(*) FILTER (WHERE y = 1 AND score < t) AS fn
  FROM j CROSS JOIN grid GROUP BY experiment, i, t
),
best AS (
  SELECT experiment, t AS threshold FROM (
    SELECT experiment, i, t,
           row_number() OVER (PARTITION BY experiment
                              ORDER BY CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2 * tp / (2 * tp + fp + fn) END DESC, i) AS rn
    FROM sweep) WHERE rn = 1
),
stacked AS (
  SELECT experiment, fold, score, y, 0.5::DOUBLE AS threshold FROM j
  UNION ALL
  SELECT experiment, 0 AS fold, score, y, threshold FROM j JOIN best USING (experiment)
),
counts AS (
  SELECT experiment, fold, count(*) AS rows, avg(y) AS valid_positive_rate, any_value(threshold) AS threshold,
         count(*) FILTER (WHERE y = 1 AND score >= threshold) AS tp,
         count(*) FILTER (WHERE y = 0 AND score >= threshold) AS fp,
         count(*) FILTER (WHERE y = 1 AND score < threshold) AS fn,
         count(*) FILTER (WHERE y = 0 AND score < threshold) AS tn,
         avg((score - y) * (score - y)) AS brier,
         avg(-(y * ln(least(greatest(score, 1e-6), 1 - 1e-6)) + (1 - y) * ln(1 - least(greatest(score, 1e-6), 1 - 1e-6)))) AS ll
  FROM stacked GROUP BY experiment, fold
),
per_score AS (
  SELECT experiment, fold, score, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg
  FROM stacked GROUP BY experiment, fold, score
),
cum AS (
  SELECT *, sum(pos) OVER w AS pos_cum, sum(neg) OVER w AS neg_cum,
         sum(pos) OVER (PARTITION BY experiment, fold) AS P, sum(neg) OVER (PARTITION BY experiment, fold) AS N
  FROM per_score WINDOW w AS (PARTITION BY experiment, fold ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
ranking AS (
  SELECT experiment, fold,
         CASE WHEN any_value(P) > 0 AND any_value(N) > 0
              THEN sum(pos * (neg_cum - neg + neg / 2.0)) / (any_value(P) * any_value(N)) END AS roc_auc,
         CASE WHEN any_value(P) > 0 AND any_value(N) > 0
              THEN sum(pos * (P - pos_cum + pos) / ((P - pos_cum + pos) + (N - neg_cum + neg))) / any_value(P) END AS pr_auc
  FROM cum GROUP BY experiment, fold
)
SELECT experiment, CAST(fold AS INTEGER) AS fold, rows, valid_positive_rate, threshold,
       (tp + tn) / rows AS accuracy,
       CASE WHEN tp + fn > 0 AND tn + fp > 0 THEN (tp / (tp + fn) + tn / (tn + fp)) / 2
            WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE tn / (tn + fp) END AS balanced_accuracy,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1,
       brier, roc_auc, pr_auc,
       CASE WHEN tp + fn > 0 AND tn + fp > 0 THEN ll END AS log_loss
FROM counts JOIN ranking USING (experiment, fold)
