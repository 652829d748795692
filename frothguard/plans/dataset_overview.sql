-- One overview record of the modelling table.
WITH m AS {{modelling_table}}
SELECT count(*) AS rows, 53 AS columns, 48 AS features, count(DISTINCT circuit_id) AS circuits,
       min(date) AS start_date, max(date) AS end_date, 'silica_conc_pct' AS target, 4.0::DOUBLE AS target_limit,
       count(*) FILTER (WHERE high_silica_risk = 1) AS positives,
       count(*) FILTER (WHERE high_silica_risk = 0) AS negatives,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE high_silica_risk = 1)) / count(*) END AS positive_rate
FROM m
