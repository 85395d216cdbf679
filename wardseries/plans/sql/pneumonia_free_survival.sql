-- Kaplan-Meier estimate of freedom from pneumonia by day since ventilation began.
WITH stays AS (
    SELECT PatientID, min(DateTime) FILTER (WHERE MechanicalVentilation) AS start, max(DateTime) AS last_row
    FROM {ventilation_flags} GROUP BY PatientID
), ends AS (
    SELECT o.Pneumonia AS ill, floor(epoch(CASE WHEN o.Pneumonia THEN o.DiagnosisTime ELSE s.last_row END - s.start) / 86400)::INT AS Day
    FROM stays s JOIN (SELECT DISTINCT * FROM outcomes) o ON o.PatientID = s.PatientID
    WHERE s.start IS NOT NULL AND (NOT o.Pneumonia OR o.DiagnosisTime >= s.start + INTERVAL 48 HOUR)
), days AS (
    SELECT unnest(generate_series(0, (SELECT max(Day) FROM ends)))::INT AS Day
), counts AS (
    SELECT d.Day, count(*) FILTER (WHERE e.ill) AS Cases, count(*) FILTER (WHERE NOT e.ill) AS Censored
    FROM days d LEFT JOIN ends e ON e.Day = d.Day GROUP BY d.Day
), risk AS (
    SELECT *, (SELECT count(*) FROM ends e WHERE e.Day >= c.Day) AS AtRisk FROM counts c
)
SELECT Day, AtRisk, Cases, Censored, product(1.0 - Cases::DOUBLE / AtRisk) OVER (ORDER BY Day) AS FreeShare FROM risk
