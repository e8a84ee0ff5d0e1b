-- Stored appointments that the change log mentions.
select appointment_id, patient_id, appointment_date, appointment_time, reason
from appointments
semi join change_log using (appointment_id)
