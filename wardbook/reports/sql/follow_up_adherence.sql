-- Each requested follow-up against the patient's next completed visit.
with requests as (
    select note_id, patient_id, visit_date,
           visit_date
               + 7 * try_cast(regexp_extract(body ->> '$.follow_up_weeks', '^[0-9]{1,3}$') as int)
               as due_date,
           (select min(appointment_date) from appointments
            where patient_id = note.patient_id and status = 'Completed'
              and appointment_date > note.visit_date and appointment_date < date '2025-07-01')
               as next_visit_date
    from (select *, try_cast(document as json) as body from clinical_notes) as note
    where (body ->> '$.follow_up_required') = 'true'
)
select *,
       case when due_date is null then 'no due date'
            when next_visit_date <= due_date then 'on time'
            when next_visit_date > due_date then 'late'
            when due_date < date '2025-07-01' then 'overdue'
            else 'open' end as state
from requests
