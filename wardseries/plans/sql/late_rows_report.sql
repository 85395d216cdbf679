-- Archive delay per source and variable.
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
SELECT Source, VariableID, count(*) AS Rows,
       count(*) FILTER (WHERE (epoch_us(Entertime) - epoch_us(Time)) / 1e6 > 3600) AS LateRows,
       count(*) FILTER (WHERE epoch_us(Entertime) < epoch_us(Time)) AS NegativeLag,
       max((epoch_us(Entertime) - epoch_us(Time)) / 1e6) AS MaxLagSeconds
FROM long GROUP BY Source, VariableID
