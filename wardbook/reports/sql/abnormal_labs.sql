-- Labs of known patients whose status mentions an abnormal result.
select lab_id, patient_id, patient_name, test_type, test_date,
       coalesce(body ->> '$.status', (body -> '$.status')::varchar) as lab_status,
       coalesce(body ->> '$.findings', (body -> '$.findings')::varchar) as findings
from (select *, try_cast(document as json) as body from lab_results)
join (select patient_id, first_name || ' ' || last_name as patient_name from patients)
     using (patient_id)
where contains(lower(strip_accents(lab_status)), 'abnormal')
