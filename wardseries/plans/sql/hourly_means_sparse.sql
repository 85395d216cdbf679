-- Hourly means of the listed monitor variables, hours with data only.
WITH per_time AS (
    SELECT PatientID, date_trunc('hour', Datetime) AS Hour, Datetime, VariableID, avg(Value) AS m FROM monvals
    WHERE Value IS NOT NULL AND NOT isnan(Value) AND VariableID IN (4000, 8280, 2010, 2600, 2610, 3845, 2410, 2400, 3110, 3200, 3000, 320, 300, 310, 5685, 341, 2200, 8290, 2510, 2520, 2530, 2900, 2910, 3501, 3730, 410, 7100, 400, 7120)
      AND PatientID IN (SELECT PatientID FROM generaldata)
    GROUP BY PatientID, date_trunc('hour', Datetime), Datetime, VariableID
)
SELECT PatientID, Hour,
       avg(m) FILTER (WHERE VariableID = 4000) AS "4000",
       avg(m) FILTER (WHERE VariableID = 8280) AS "8280",
       avg(m) FILTER (WHERE VariableID = 2010) AS "2010",
       avg(m) FILTER (WHERE VariableID = 2600) AS "2600",
       avg(m) FILTER (WHERE VariableID = 2610) AS "2610",
       avg(m) FILTER (WHERE VariableID = 3845) AS "3845",
       avg(m) FILTER (WHERE VariableID = 2410) AS "2410",
       avg(m) FILTER (WHERE VariableID = 2400) AS "2400",
       avg(m) FILTER (WHERE VariableID = 3110) AS "3110",
       avg(m) FILTER (WHERE VariableID = 3200) AS "3200",
       avg(m) FILTER (WHERE VariableID = 3000) AS "3000",
       avg(m) FILTER (WHERE VariableID = 320) AS "320",
       avg(m) FILTER (WHERE VariableID = 300) AS "300",
       avg(m) FILTER (WHERE VariableID = 310) AS "310",
       avg(m) FILTER (WHERE VariableID = 5685) AS "5685",
       avg(m) FILTER (WHERE VariableID = 341) AS "341",
       avg(m) FILTER (WHERE VariableID = 2200) AS "2200",
       avg(m) FILTER (WHERE VariableID = 8290) AS "8290",
       avg(m) FILTER (WHERE VariableID = 2510) AS "2510",
       avg(m) FILTER (WHERE VariableID = 2520) AS "2520",
       avg(m) FILTER (WHERE VariableID = 2530) AS "2530",
       avg(m) FILTER (WHERE VariableID = 2900) AS "2900",
       avg(m) FILTER (WHERE VariableID = 2910) AS "2910",
       avg(m) FILTER (WHERE VariableID = 3501) AS "3501",
       avg(m) FILTER (WHERE VariableID = 3730) AS "3730",
       avg(m) FILTER (WHERE VariableID = 410) AS "410",
       avg(m) FILTER (WHERE VariableID = 7100) AS "7100",
       avg(m) FILTER (WHERE VariableID = 400) AS "400",
       avg(m) FILTER (WHERE VariableID = 7120) AS "7120"
FROM per_time GROUP BY PatientID, Hour
