-- Whole notes whose follow-up flag is set.
select * exclude (body), 1 as follow_up_required,
       try_cast(regexp_extract(body ->> '$.vitals.heart_rate_bpm', '^[0-9]{1,9}$') as int)
           as heart_rate_bpm
from (select *, try_cast(document as json) as body from clinical_notes)
where (body ->> '$.follow_up_required') = 'true'
