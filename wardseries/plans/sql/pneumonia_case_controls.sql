-- Every case against every possible control, ranked.
WITH stays AS (
    SELECT PatientID, min(DateTime) AS first_flag, max(DateTime) AS last_flag FROM {ventilation_flags} WHERE MechanicalVentilation GROUP BY PatientID
), patients AS (
    SELECT s.*, g.Sex, g.BirthYear, o.Pneumonia, o.DiagnosisTime
    FROM stays s JOIN (SELECT DISTINCT PatientID, Sex, BirthYear FROM generaldata) g ON g.PatientID = s.PatientID
    JOIN (SELECT DISTINCT * FROM outcomes) o ON o.PatientID = s.PatientID
    WHERE g.Sex IS NOT NULL AND g.BirthYear IS NOT NULL
), pairs AS (
    SELECT a.PatientID AS CaseID, b.PatientID AS ControlID, b.first_flag + (a.DiagnosisTime - a.first_flag) AS ReferenceTime,
           row_number() OVER (PARTITION BY a.PatientID ORDER BY abs(a.BirthYear - b.BirthYear),
                              abs(epoch_us(a.first_flag) - epoch_us(b.first_flag)), b.PatientID)::INT AS Rank
    FROM patients a JOIN patients b ON a.Sex = b.Sex AND a.PatientID <> b.PatientID
    WHERE a.Pneumonia AND a.DiagnosisTime >= a.first_flag + INTERVAL 48 HOUR
      AND b.last_flag >= b.first_flag + (a.DiagnosisTime - a.first_flag)
      AND (NOT b.Pneumonia OR b.DiagnosisTime > b.first_flag + (a.DiagnosisTime - a.first_flag))
)
SELECT CaseID, Rank, ControlID, ReferenceTime FROM pairs WHERE Rank <= 4
