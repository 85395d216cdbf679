-- Valid values below or above the catalogue bounds, per catalogued variable.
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
SELECT l.Source, l.VariableID, r.LowerBound, r.UpperBound, count(*) AS ValidRows,
       count(*) FILTER (WHERE l.Value < r.LowerBound) AS BelowLower,
       count(*) FILTER (WHERE r.UpperBound IS NOT NULL AND l.Value > r.UpperBound) AS AboveUpper
FROM long l JOIN variablerefs r ON l.VariableID = r.VariableID
WHERE l.Value IS NOT NULL
GROUP BY l.Source, l.VariableID, r.LowerBound, r.UpperBound
