-- The fields of every note that doctors amend.
select note_id,
       coalesce(body ->> '$.subjective', (body -> '$.subjective')::varchar) as subjective,
       coalesce(body ->> '$.doctor_comment', (body -> '$.doctor_comment')::varchar)
           as updated_comment,
       coalesce(body ->> '$.follow_up_weeks', (body -> '$.follow_up_weeks')::varchar)
           as follow_up_weeks,
       coalesce(body ->> '$.vitals.blood_pressure', (body -> '$.vitals.blood_pressure')::varchar)
           as blood_pressure,
       coalesce((body ->> '$.follow_up_required') = 'true', false)::int as follow_up_required
from (select *, try_cast(document as json) as body from clinical_notes)
