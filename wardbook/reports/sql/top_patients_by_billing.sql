-- The 15 patients whose appointments were billed highest.
with billed as (
    select patient_id, first_name || ' ' || last_name as patient_name, insurance_provider,
           appointments, total_billed_eur
    from (
        select visit.patient_id, count(*) as appointments,
               sum(amount_eur)::decimal(18, 2) as total_billed_eur
        from billing
        join appointments as visit using (appointment_id)
        group by 1
    )
    join patients using (patient_id)
)
select (row_number() over (order by total_billed_eur desc, patient_id))::int as position, *
from billed
qualify position <= 15
