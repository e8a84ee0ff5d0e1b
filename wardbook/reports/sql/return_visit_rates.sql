-- Completed visits that another follows within 30 days. Ratios are rounded half up.
with visits as (select * from appointments where status = 'Completed'),
waits as (
    select visit.doctor_id, later.appointment_date - visit.appointment_date as days
    from visits as visit
    asof left join visits as later
        on visit.patient_id = later.patient_id and visit.appointment_date < later.appointment_date
),
totals as (
    select department_id,
           count(waits.doctor_id) as visits,
           count(*) filter (days <= 30) as "returns",
           sum(days) filter (days <= 30) as days
    from departments
    left join doctors using (department_id)
    left join waits on waits.doctor_id = doctors.doctor_id
    group by 1
)
select department_id, visits, "returns",
       (((20000 * "returns" + visits) // nullif(2 * visits, 0)) * 0.01)::decimal(5, 2)
           as return_pct,
       (((200 * days::bigint + "returns") // nullif(2 * "returns", 0)) * 0.01)::decimal(5, 2)
           as mean_days_to_return
from totals
