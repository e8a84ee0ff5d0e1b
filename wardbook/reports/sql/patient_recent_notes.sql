-- Each patient's three newest notes. `->>` drops JSON null, which `->` brings back as text.
select patient_id,
       (row_number() over (partition by patient_id order by visit_date desc, note_id))::int
           as position,
       note_id, visit_date,
       coalesce(body ->> '$.subjective', (body -> '$.subjective')::varchar)
           as subjective_note,
       coalesce(body ->> '$.vitals.blood_pressure', (body -> '$.vitals.blood_pressure')::varchar)
           as blood_pressure,
       coalesce(body ->> '$.vitals.heart_rate_bpm', (body -> '$.vitals.heart_rate_bpm')::varchar)
           as heart_rate_bpm,
       coalesce(body ->> '$.doctor_comment', (body -> '$.doctor_comment')::varchar)
           as doctor_comment
from (select *, try_cast(document as json) as body from clinical_notes)
qualify position <= 3
