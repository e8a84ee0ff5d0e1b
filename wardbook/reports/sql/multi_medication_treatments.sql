-- Medication treatments of known patients with three or more entries.
with listed as (
    select treatment_id, patient_id, try_cast(document as json) -> '$.medications' as drugs
    from treatment_records
    where rtrim(lower(strip_accents(treatment_type)), ' ') = 'medication'
)
select treatment_id, patient_id, first_name || ' ' || last_name as patient_name,
       greatest(json_array_length(drugs), len(json_keys(drugs)))::int as medication_count,
       drugs::varchar as medications
from listed
join patients using (patient_id)
where medication_count >= 3
