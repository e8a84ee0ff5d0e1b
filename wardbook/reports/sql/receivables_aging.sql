-- Unsettled bills by insurer, status and age on the default as-of day.
with insured as (
    select patient_id, min(insurance_provider) over (partition by insurer_key) as insurer
    from (select *, rtrim(lower(strip_accents(insurance_provider)), ' ') as insurer_key
          from patients)
    where insurer_key <> ''
)
select coalesce(insurer, '') as insurer, payment_status,
       case when age <= 30 then '0-30'
            when age <= 60 then '31-60'
            when age <= 90 then '61-90'
            else 'over 90' end as age_band,
       count(*) as bills,
       count(distinct patient_id) as patients,
       sum(amount_eur)::decimal(18, 2) as amount_eur,
       min(billing_date) as oldest_billing_date
from (select *, date '2025-07-01' - billing_date as age from billing)
left join insured using (patient_id)
where payment_status in ('Pending', 'Overdue', 'Partially Paid')
group by 1, 2, 3
