-- The 20 entries of the follow-up queue with the smallest ids.
select note_id, patient_id, patient_name, visit_date, doctor_name,
       coalesce(body ->> '$.vitals.blood_pressure', (body -> '$.vitals.blood_pressure')::varchar)
           as blood_pressure,
       try_cast(regexp_extract(body ->> '$.vitals.heart_rate_bpm', '^[0-9]{1,9}$') as int)
           as heart_rate_bpm,
       coalesce(body ->> '$.follow_up_weeks', (body -> '$.follow_up_weeks')::varchar)
           as follow_up_weeks,
       coalesce(body ->> '$.doctor_comment', (body -> '$.doctor_comment')::varchar)
           as doctor_comment
from (select *, try_cast(document as json) as body from clinical_notes)
join (select patient_id, first_name || ' ' || last_name as patient_name from patients)
     using (patient_id)
join (select doctor_id, first_name || ' ' || last_name as doctor_name from doctors)
     using (doctor_id)
where (body ->> '$.follow_up_required') = 'true'
order by note_id
limit 20
