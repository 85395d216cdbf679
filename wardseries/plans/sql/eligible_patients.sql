-- Patients admitted strictly after the cutoff.
SELECT DISTINCT PatientID, AdmissionTime FROM generaldata WHERE AdmissionTime > TIMESTAMP '2008-01-01 00:00:00'
