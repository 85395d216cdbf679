-- Quarantined rows with the first failed check.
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
, checked AS (
    SELECT l.*,
           CASE WHEN l.Value IS NULL THEN 'missing_value'
                WHEN l.PatientID NOT IN (SELECT PatientID FROM generaldata) THEN 'unknown_patient'
                WHEN r.VariableID IS NULL THEN 'unknown_variable'
                WHEN r.Source <> l.Source THEN 'wrong_source'
                WHEN l.Value < r.LowerBound OR (r.UpperBound IS NOT NULL AND l.Value > r.UpperBound) THEN 'out_of_range'
                WHEN l.Entertime < l.Time THEN 'entered_early'
           END AS Reason
    FROM long l LEFT JOIN variablerefs r ON l.VariableID = r.VariableID
)
SELECT Source, PatientID, Time, VariableID, Value, Entertime, Status, Reason FROM checked WHERE Reason IS NOT NULL
