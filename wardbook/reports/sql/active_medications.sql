-- Each patient's drugs in active treatments.
with entries as (
    select treatment_id, patient_id, doctor_id, unnest(body -> '$.medications[*]') as entry
    from (select *, try_cast(document as json) as body from treatment_records)
    where rtrim(lower(strip_accents(body ->> '$.status')), ' ') = 'active'
)
select patient_id, entry ->> '$' as medication,
       count(distinct treatment_id) as treatments,
       count(distinct doctor_id) as doctors,
       count(*) over (partition by patient_id) as patient_medications
from entries
where json_type(entry) = 'VARCHAR'
group by 1, 2
