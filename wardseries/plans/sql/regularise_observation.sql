-- Nursing score on a dense per-patient minute grid.
WITH obs_kept AS (
    SELECT PatientID, DateTime AS t, VariableID, Value FROM observrec
    WHERE Value IS NOT NULL AND NOT isnan(Value) AND VariableID IN (15001552) AND PatientID IN (SELECT PatientID FROM generaldata)
), obs_per_time AS (
    SELECT PatientID, date_trunc('minute', t) AS b, t, VariableID, avg(Value) AS m
    FROM obs_kept GROUP BY PatientID, date_trunc('minute', t), t, VariableID
), obs_cells AS (
    SELECT PatientID, b, VariableID, avg(m) AS v FROM obs_per_time GROUP BY PatientID, b, VariableID
), obs_spans AS (
    SELECT PatientID, min(b) AS lo, max(b) AS hi FROM obs_cells GROUP BY PatientID
), obs_keys AS (
    SELECT PatientID, unnest(generate_series(lo, hi, INTERVAL 1 MINUTE)) AS b FROM obs_spans
), obs AS (
    SELECT g.PatientID, g.b AS DateTime,
           max(CASE WHEN c.VariableID = 15001552 THEN c.v END) AS "15001552"
    FROM obs_keys g LEFT JOIN obs_cells c ON c.PatientID = g.PatientID AND c.b = g.b
    GROUP BY g.PatientID, g.b
)
SELECT * FROM obs
