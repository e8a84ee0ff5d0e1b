-- Each lab with the latest usable note up to its day.
with vitals as (
    select patient_id, note_id, visit_date,
           try_cast(regexp_extract(body ->> '$.vitals.heart_rate_bpm', '^[0-9]{1,9}$') as int)
               as heart_rate_bpm,
           coalesce(body ->> '$.vitals.blood_pressure',
                    (body -> '$.vitals.blood_pressure')::varchar) as blood_pressure
    from (select *, try_cast(document as json) as body from clinical_notes)
    where heart_rate_bpm is not null
    qualify note_id = min(note_id) over (partition by patient_id, visit_date)
)
select lab_id, lab.patient_id, test_date, note_id, visit_date, heart_rate_bpm, blood_pressure
from lab_results as lab
asof left join vitals on lab.patient_id = vitals.patient_id and test_date >= visit_date
