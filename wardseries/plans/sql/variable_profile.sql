-- Missing values, patients and value distribution per source and variable.
WITH long AS (
    SELECT 'monvals' AS Source, PatientID, Datetime AS Time, VariableID, Value, Entertime, Status FROM monvals
    UNION ALL SELECT 'dervals', PatientID, Datetime, VariableID, Value, Entertime, Status FROM dervals
    UNION ALL SELECT 'labres', PatientID, SampleTime, VariableID, Value, Entertime, Status FROM labres
    UNION ALL SELECT 'observrec', PatientID, DateTime, VariableID, Value, Entertime, Status FROM observrec
)
SELECT Source, VariableID, count(*) AS Rows,
       count(*) FILTER (WHERE Value IS NULL) AS NullValues,
       count(*) FILTER (WHERE isnan(Value)) AS NaNValues,
       count(DISTINCT PatientID) AS Patients,
       min(Value) FILTER (WHERE NOT isnan(Value)) AS MinValue,
       max(Value) FILTER (WHERE NOT isnan(Value)) AS MaxValue,
       avg(Value) FILTER (WHERE NOT isnan(Value)) AS MeanValue,
       stddev_samp(Value) FILTER (WHERE NOT isnan(Value)) AS StddevValue
FROM long GROUP BY Source, VariableID
