-- The 20 busiest doctors. The rate is rounded half up by integer division.
with workload as (
    select doctor_id, first_name || ' ' || last_name as doctor_name, department_name,
           coalesce(booked, 0) as total_appointments,
           (((20000 * kept + booked) // (2 * booked)) * 0.01)::decimal(5, 2) as completed_pct,
           coalesce(billed, 0)::decimal(18, 2) as revenue_eur
    from doctors
    join departments using (department_id)
    left join (
        select doctor_id, count(*) as booked, sum(amount_eur) as billed,
               count(*) filter (status = 'Completed') as kept
        from appointments
        left join billing using (appointment_id)
        group by 1
    ) using (doctor_id)
)
select (row_number() over (order by total_appointments desc, revenue_eur desc,
                           doctor_id))::int as position, *
from workload
qualify position <= 20
