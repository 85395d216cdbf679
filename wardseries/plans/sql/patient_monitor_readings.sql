-- Raw monitor readings of the patient with the most monitor rows.
SELECT PatientID, Datetime, Entertime, VariableID, Value, Status FROM monvals
WHERE PatientID = (SELECT PatientID FROM monvals GROUP BY PatientID ORDER BY count(*) DESC, PatientID LIMIT 1)
