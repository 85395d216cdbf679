-- The last entered version of each (source, patient, time, variable).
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
, ranked AS (
    SELECT *, row_number() OVER (PARTITION BY Source, PatientID, Time, VariableID
                                 ORDER BY Entertime DESC, Value DESC NULLS LAST, Status DESC) AS rn
    FROM long
)
SELECT Source, PatientID, Time, VariableID, Value, Entertime, Status FROM ranked WHERE rn = 1
