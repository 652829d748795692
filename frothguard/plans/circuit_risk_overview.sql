-- Per circuit: hours, raw samples, risky hours and rate, mean grade, active period, site.
WITH m AS {{modelling_table}}
SELECT m.circuit_id, upper(trim(any_value(c.site))) AS site, count(*) AS hours, CAST(sum(rows_per_timestamp) AS BIGINT) AS raw_rows,
       count(*) FILTER (WHERE high_silica_risk = 1) AS positive_hours,
       (count(*) FILTER (WHERE high_silica_risk = 1)) / count(*) AS positive_rate,
       avg(silica_conc_pct) AS mean_silica, min(date) AS first_date, max(date) AS last_date
FROM m LEFT JOIN circuits c ON c.circuit_id = m.circuit_id
GROUP BY m.circuit_id
