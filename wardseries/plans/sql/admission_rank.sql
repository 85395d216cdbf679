-- Patients numbered in order of admission.
SELECT PatientID, AdmissionTime, row_number() OVER (ORDER BY AdmissionTime, PatientID) AS Rank
FROM (SELECT DISTINCT PatientID, AdmissionTime FROM generaldata WHERE AdmissionTime IS NOT NULL)
