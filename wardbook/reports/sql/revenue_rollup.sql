-- Bills per department and month, per department, and overall.
with bills as (
    select billing.*, departments.department_id, strftime(billing_date, '%Y-%m') as billing_month
    from billing
    left join appointments using (appointment_id)
    left join doctors using (doctor_id)
    left join departments on departments.department_id = doctors.department_id
)
select case grouping(department_id, billing_month)
           when 0 then 'month' when 1 then 'department' else 'all' end as level,
       department_id, billing_month,
       count(*) as bills,
       count(distinct patient_id) as patients,
       sum(amount_eur)::decimal(18, 2) as billed_eur,
       coalesce(sum(amount_eur) filter (payment_status = 'Paid'), 0)::decimal(18, 2) as paid_eur
from bills
group by rollup (department_id, billing_month)
having count(*) > 0
