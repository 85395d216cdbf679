WITH flagged AS MATERIALIZED (
    SELECT PatientID, DateTime FROM {ventilation_flags} WHERE MechanicalVentilation
), days AS (
    SELECT year(d) AS Year, count(*) AS n FROM (SELECT DISTINCT PatientID, DateTime::DATE AS d FROM flagged) GROUP BY 1
), cases AS (
    SELECT year(o.DiagnosisTime) AS Year, count(DISTINCT o.PatientID) AS n
    FROM outcomes o JOIN (SELECT PatientID, min(DateTime) AS t FROM flagged GROUP BY 1) f ON f.PatientID = o.PatientID
    WHERE o.Pneumonia AND o.DiagnosisTime >= f.t + INTERVAL 48 HOUR GROUP BY 1
)
SELECT Year, coalesce(days.n, 0) AS VentilatorDays, coalesce(cases.n, 0) AS Cases,
       1000.0::DOUBLE * coalesce(cases.n, 0) / nullif(days.n, 0) AS CasesPer1000Days
FROM days FULL JOIN cases USING (Year)
