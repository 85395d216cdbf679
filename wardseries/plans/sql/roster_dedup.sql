-- One roster row per patient.
SELECT DISTINCT PatientID, AdmissionTime, Sex, BirthYear, Position FROM generaldata
