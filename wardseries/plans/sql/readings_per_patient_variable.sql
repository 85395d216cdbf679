-- Row counts, valid counts, value range and time span per source, patient and variable.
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
SELECT Source, PatientID, VariableID, count(*) AS Rows, count(Value) AS ValidRows,
       avg(Value) AS MeanValue, min(Value) AS MinValue, max(Value) AS MaxValue,
       min(Time) AS FirstTime, max(Time) AS LastTime
FROM long GROUP BY Source, PatientID, VariableID
