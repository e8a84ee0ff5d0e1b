-- Each patient's three newest labs.
select patient_id,
       (row_number() over (partition by patient_id order by test_date desc, lab_id))::int
           as position,
       lab_id, test_type, test_date,
       coalesce(body ->> '$.status', (body -> '$.status')::varchar) as lab_status,
       coalesce(body ->> '$.findings', (body -> '$.findings')::varchar) as findings
from (select *, try_cast(document as json) as body from lab_results)
qualify position <= 3
