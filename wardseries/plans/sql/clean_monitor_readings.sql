-- Usable monitor readings.
SELECT PatientID, Datetime, Entertime, VariableID, Value, Status FROM monvals
WHERE Value IS NOT NULL AND NOT isnan(Value) AND VariableID IN (4000, 8280, 2010, 2600, 2610, 3845, 2410, 2400, 3110, 3200, 3000, 320, 300, 310, 5685, 341, 2200, 8290, 2510, 2520, 2530, 2900, 2910, 3501, 3730, 410, 7100, 400, 7120)
  AND PatientID IN (SELECT PatientID FROM generaldata)
