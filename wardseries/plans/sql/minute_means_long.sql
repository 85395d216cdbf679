-- Per-minute means of every variable of every source, long form.
WITH long AS (
    SELECT 'monvals' AS Source, PatientID, Datetime AS Time, VariableID, Value FROM monvals
    UNION ALL SELECT 'dervals', PatientID, Datetime, VariableID, Value FROM dervals
    UNION ALL SELECT 'labres', PatientID, SampleTime, VariableID, Value FROM labres
    UNION ALL SELECT 'observrec', PatientID, DateTime, VariableID, Value FROM observrec
), per_time AS (
    SELECT Source, PatientID, VariableID, date_trunc('minute', Time) AS Minute, Time, avg(Value) AS m, count(*) AS n
    FROM long WHERE Value IS NOT NULL AND NOT isnan(Value) AND PatientID IN (SELECT PatientID FROM generaldata)
    GROUP BY Source, PatientID, VariableID, date_trunc('minute', Time), Time
)
SELECT Source, PatientID, VariableID, Minute, avg(m) AS Value, sum(n) AS Readings
FROM per_time GROUP BY Source, PatientID, VariableID, Minute
