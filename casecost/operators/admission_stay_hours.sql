SELECT admission_id, patient_id, admitted_at, discharged_at, (epoch_us(discharged_at) - epoch_us(admitted_at)) / 3600000000.0 AS stay_hours FROM admissions
