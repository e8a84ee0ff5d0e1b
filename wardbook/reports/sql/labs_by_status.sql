-- Whole labs that were reviewed as abnormal, in any spelling.
select * exclude (body),
       coalesce(body ->> '$.status', (body -> '$.status')::varchar) as lab_status
from (select *, try_cast(document as json) as body from lab_results)
where rtrim(lower(strip_accents(lab_status)), ' ') = 'abnormal - reviewed'
