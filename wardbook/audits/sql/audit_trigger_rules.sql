-- Stored rows that the data-quality rules would refuse on the default as-of day.
select 'patients' as table_name, patient_id::varchar as row_key,
       'date_of_birth cannot be in the future' as reject_reason
from patients
where date_of_birth > date '2025-07-01'
union all
select 'billing', bill_id::varchar,
       'billing can only be created for a completed appointment belonging to the same patient'
from billing
anti join (from appointments where status = 'Completed') using (appointment_id, patient_id)
union all
select 'clinical_notes', note_id, 'clinical note document must contain a subjective field'
from clinical_notes
where json_exists(try_cast(document as json), '$.subjective') is not true
union all
select 'lab_results', lab_id, 'lab result document must contain a status field'
from lab_results
where json_exists(try_cast(document as json), '$.status') is not true
