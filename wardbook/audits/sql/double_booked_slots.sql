-- Slots that two or more appointments occupy.
select doctor_id, appointment_date, appointment_time,
       count(*) as appointments,
       count(distinct patient_id) as patients,
       min(appointment_id) as first_appointment_id,
       max(appointment_id) as last_appointment_id
from appointments
where status in ('Scheduled', 'Completed')
group by 1, 2, 3
having count(*) > 1
