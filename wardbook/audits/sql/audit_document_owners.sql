-- Documents filed under another patient or doctor than their appointment's.
with filed as (
    select 'clinical_notes' as collection_name, note_id as document_id, * from clinical_notes
    union all by name
    select 'treatment_records' as collection_name, treatment_id as document_id, *
    from treatment_records
    union all by name
    select 'lab_results' as collection_name, lab_id as document_id, * from lab_results
)
select collection_name, document_id, appointment_id, filed.patient_id,
       visit.patient_id as appointment_patient_id,
       case when filed.doctor_id = visit.doctor_id then 'patient'
            when filed.patient_id = visit.patient_id then 'doctor'
            else 'both' end as mismatch
from filed
join appointments as visit using (appointment_id)
where filed.patient_id <> visit.patient_id or filed.doctor_id <> visit.doctor_id
