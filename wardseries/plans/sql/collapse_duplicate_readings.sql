-- Mean of monitor readings sharing patient, exact time and variable.
SELECT PatientID, Datetime, VariableID, avg(Value) AS Value, count(*) AS Readings FROM monvals
WHERE Value IS NOT NULL AND NOT isnan(Value) GROUP BY PatientID, Datetime, VariableID
