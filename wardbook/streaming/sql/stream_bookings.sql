-- The earliest valid booking call for each free slot.
with bids as (
    select distinct call_id, patient_id, doctor_id, booking.*
    from procedure_calls
    where procedure_name = 'book_appointment'
)
select doctor_id, appointment_date, appointment_time, call_id, patient_id, reason,
       count(*) over slot - 1 as calls_refused
from bids
semi join patients using (patient_id)
semi join doctors using (doctor_id)
anti join (from appointments where status in ('Scheduled', 'Completed'))
     using (doctor_id, appointment_date, appointment_time)
where appointment_date is not null and appointment_time is not null
  and coalesce(length(reason), 0) <= 255
window slot as (partition by doctor_id, appointment_date, appointment_time)
qualify call_id = min(call_id) over slot
