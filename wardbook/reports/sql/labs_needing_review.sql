-- The 15 newest labs that are exactly abnormal or pending.
with waiting as (
    select lab_id, patient_id, patient_name, test_type, test_date,
           coalesce(body ->> '$.status', (body -> '$.status')::varchar) as lab_status,
           coalesce(body ->> '$.findings', (body -> '$.findings')::varchar) as findings
    from (select *, try_cast(document as json) as body from lab_results)
    join (select patient_id, first_name || ' ' || last_name as patient_name from patients)
         using (patient_id)
    where lab_status in ('Abnormal - Reviewed', 'Pending Review')
)
select (row_number() over (order by test_date desc, lab_id))::int as position, *
from waiting
qualify position <= 15
