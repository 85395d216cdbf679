-- Size of the cohort under 16 rules for mechanical ventilation, and patients gained and lost against the present rule.
WITH merged AS (
    SELECT m.* FROM {merge_sources} m
    WHERE m.PatientID IN (SELECT PatientID FROM generaldata WHERE AdmissionTime > TIMESTAMP '2008-01-01')
), peaks AS (
    SELECT *, etCO2 AS p0,
           max(etCO2) OVER (PARTITION BY PatientID ORDER BY DateTime ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) AS p3,
           max(etCO2) OVER (PARTITION BY PatientID ORDER BY DateTime ROWS BETWEEN 10 PRECEDING AND 10 FOLLOWING) AS p10,
           max(etCO2) OVER (PARTITION BY PatientID ORDER BY DateTime ROWS BETWEEN 60 PRECEDING AND 60 FOLLOWING) AS p60
    FROM merged
), kept AS MATERIALIZED (
    SELECT PatientID, p0, p3, p10, p60 FROM peaks WHERE coalesce("2010", "3200", "20000700", Temp) IS NOT NULL
), rules AS (
    SELECT t AS Threshold, r AS Reach FROM (SELECT unnest([1.0, 5.0, 10.0, 20.0])::DOUBLE AS t), (SELECT unnest([0, 3, 10, 60]) AS r)
), patients AS (
    SELECT Threshold, Reach, PatientID, count(*) AS n,
           count(*) FILTER (WHERE CASE Reach WHEN 0 THEN p0 WHEN 3 THEN p3 WHEN 10 THEN p10 ELSE p60 END > Threshold) AS flagged,
           count(*) FILTER (WHERE p3 > 1) AS now
    FROM kept, rules GROUP BY ALL
)
SELECT r.Threshold, r.Reach, count(*) FILTER (WHERE flagged > 0) AS Patients, coalesce(sum(n) FILTER (WHERE flagged > 0), 0)::BIGINT AS Rows,
       coalesce(sum(flagged), 0)::BIGINT AS FlaggedRows, count(*) FILTER (WHERE flagged > 0 AND now = 0) AS AddedPatients,
       count(*) FILTER (WHERE flagged = 0 AND now > 0) AS DroppedPatients
FROM rules r LEFT JOIN patients p ON p.Threshold = r.Threshold AND p.Reach = r.Reach GROUP BY r.Threshold, r.Reach
