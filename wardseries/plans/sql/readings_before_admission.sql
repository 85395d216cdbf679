-- Rows measured before the patient's admission.
WITH long AS (
    SELECT 'monvals' AS Source, PatientID, Datetime AS Time, VariableID,
           CASE WHEN isnan(Value) THEN NULL ELSE Value END AS Value, Entertime, Status FROM monvals
    UNION ALL
    SELECT 'dervals', PatientID, Datetime, VariableID,
           CASE WHEN isnan(Value) THEN NULL ELSE Value END, Entertime, Status FROM dervals
    UNION ALL
    SELECT 'labres', PatientID, SampleTime, VariableID,
           CASE WHEN isnan(Value) THEN NULL ELSE Value END, Entertime, Status FROM labres
    UNION ALL
    SELECT 'observrec', PatientID, DateTime, VariableID,
           CASE WHEN isnan(Value) THEN NULL ELSE Value END, Entertime, Status FROM observrec
)
, roster AS (SELECT DISTINCT PatientID, AdmissionTime FROM generaldata WHERE AdmissionTime IS NOT NULL)
SELECT l.Source, l.PatientID, r.AdmissionTime, count(*) AS EarlyRows, min(l.Time) AS Earliest
FROM long l JOIN roster r ON l.PatientID = r.PatientID
WHERE l.Time < r.AdmissionTime
GROUP BY l.Source, l.PatientID, r.AdmissionTime
