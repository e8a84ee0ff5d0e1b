-- References that point at no row.
with filed as (
    select 'clinical_notes' as collection_name, note_id as document_id, * from clinical_notes
    union all by name
    select 'treatment_records' as collection_name, treatment_id as document_id, *
    from treatment_records
    union all by name
    select 'lab_results' as collection_name, lab_id as document_id, * from lab_results
),
referrers as (
    select 'doctors' as table_name, doctor_id::varchar as row_key, department_id from doctors
    union all by name
    select 'appointments' as table_name, appointment_id::varchar as row_key, patient_id, doctor_id
    from appointments
    union all by name
    select 'billing' as table_name, bill_id::varchar as row_key, patient_id, appointment_id
    from billing
    union all by name
    select collection_name as table_name, document_id as row_key,
           patient_id, doctor_id, appointment_id
    from filed
),
parents(column_name, missing_id) as (
    select 'department_id', department_id from departments
    union all select 'doctor_id', doctor_id from doctors
    union all select 'patient_id', patient_id from patients
    union all select 'appointment_id', appointment_id from appointments
)
select *
from (unpivot referrers on department_id, doctor_id, patient_id, appointment_id
      into name column_name value missing_id)
anti join parents using (column_name, missing_id)
