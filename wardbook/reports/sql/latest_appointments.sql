-- The 20 latest entries of the timeline.
with timeline as (
    select visit.patient_id, patient_name, appointment_id, appointment_date, appointment_time,
           status as appointment_status, reason, doctor_name, department_name,
           amount_eur, payment_status
    from appointments as visit
    left join (select appointment_id, amount_eur, payment_status from billing)
         using (appointment_id)
    join (select patient_id, first_name || ' ' || last_name as patient_name from patients)
         using (patient_id)
    join (select doctor_id, department_id, first_name || ' ' || last_name as doctor_name
          from doctors) using (doctor_id)
    join departments using (department_id)
)
select (row_number() over (order by appointment_date desc, appointment_time desc,
                           appointment_id))::int as position, *
from timeline
qualify position <= 20
