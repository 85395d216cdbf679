-- White cell count on a dense per-patient minute grid of sample time.
WITH lab_kept AS (
    SELECT PatientID, SampleTime AS t, VariableID, Value FROM labres
    WHERE Value IS NOT NULL AND NOT isnan(Value) AND VariableID IN (20000700) AND PatientID IN (SELECT PatientID FROM generaldata)
), lab_per_time AS (
    SELECT PatientID, date_trunc('minute', t) AS b, t, VariableID, avg(Value) AS m
    FROM lab_kept GROUP BY PatientID, date_trunc('minute', t), t, VariableID
), lab_cells AS (
    SELECT PatientID, b, VariableID, avg(m) AS v FROM lab_per_time GROUP BY PatientID, b, VariableID
), lab_spans AS (
    SELECT PatientID, min(b) AS lo, max(b) AS hi FROM lab_cells GROUP BY PatientID
), lab_keys AS (
    SELECT PatientID, unnest(generate_series(lo, hi, INTERVAL 1 MINUTE)) AS b FROM lab_spans
), lab AS (
    SELECT g.PatientID, g.b AS SampleTime,
           max(CASE WHEN c.VariableID = 20000700 THEN c.v END) AS "20000700"
    FROM lab_keys g LEFT JOIN lab_cells c ON c.PatientID = g.PatientID AND c.b = g.b
    GROUP BY g.PatientID, g.b
)
SELECT * FROM lab
