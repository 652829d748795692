-- Distinct scored rows with a value, joined to the modelling table on (circuit_id, date).
SELECT s.experiment, s.fold, s.circuit_id, s.date, s.score, m.silica_conc_pct, m.high_silica_risk AS y
FROM (SELECT DISTINCT * FROM risk_scores WHERE score IS NOT NULL) s
JOIN {{modelling_table}} m ON m.circuit_id = s.circuit_id AND m.date = CAST(s.date AS TIMESTAMP)
