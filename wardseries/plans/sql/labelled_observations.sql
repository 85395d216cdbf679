-- Long rows labelled with the catalogue name and unit.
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
SELECT l.Source, l.PatientID, l.Time, l.VariableID, l.Value, l.Entertime, l.Status, r.VariableName, r.Unit
FROM long l LEFT JOIN variablerefs r ON l.VariableID = r.VariableID
