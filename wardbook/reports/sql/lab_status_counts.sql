-- Labs by loosely compared test type and exact status.
select min(test_type) as test_type,
       coalesce(body ->> '$.status', (body -> '$.status')::varchar) as lab_status,
       count(*) as total_results
from (select *, try_cast(document as json) as body from lab_results) as lab
group by rtrim(lower(strip_accents(lab.test_type)), ' '), 2
