-- Each doctor's completed visits, and the bills and documents they have or lack.
with visits as (
    select doctor_id, appointment_id, amount_eur, bill_id,
           (select count(*) from clinical_notes where appointment_id = visit.appointment_id) as n,
           (select count(*) from treatment_records
            where appointment_id = visit.appointment_id) as t,
           (select count(*) from lab_results where appointment_id = visit.appointment_id) as l
    from appointments as visit
    left join billing using (appointment_id)
    where status = 'Completed'
)
select doctor_id,
       count(appointment_id) as completed_visits,
       count(appointment_id) - count(bill_id) as unbilled_visits,
       count(*) filter (n = 0) as visits_without_note,
       coalesce(sum(n), 0)::bigint as notes,
       coalesce(sum(t), 0)::bigint as treatments,
       coalesce(sum(l), 0)::bigint as labs,
       coalesce(sum(amount_eur), 0)::decimal(18, 2) as billed_eur
from doctors
left join visits using (doctor_id)
group by 1
