-- Each patient's details and activity.
select patient_id, first_name || ' ' || last_name as patient_name,
       gender, date_of_birth, blood_type, insurance_provider,
       coalesce(visits, 0) as total_appointments,
       coalesce(notes, 0) as clinical_notes,
       coalesce(treatments, 0) as treatment_records,
       coalesce(labs, 0) as lab_results,
       coalesce(billed, 0)::decimal(18, 2) as total_billed_eur,
       latest_clinical_note_date, latest_lab_test_date
from patients
left join (select patient_id, count(*) as visits from appointments group by 1) using (patient_id)
left join (select patient_id, sum(amount_eur) as billed from billing group by 1) using (patient_id)
left join (select patient_id, count(*) as treatments
           from treatment_records group by 1) using (patient_id)
left join (select patient_id, count(*) as notes, max(visit_date) as latest_clinical_note_date
           from clinical_notes group by 1) using (patient_id)
left join (select patient_id, count(*) as labs, max(test_date) as latest_lab_test_date
           from lab_results group by 1) using (patient_id)
