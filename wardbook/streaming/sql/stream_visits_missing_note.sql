-- Completed visits whose first note call is missing or more than 24 hours late.
with completions as (
    select appointment_id, call_id, epoch_us(called_at) as completed_at
    from procedure_calls
    where procedure_name = 'complete_visit' and appointment_id is not null
    qualify row_number() over (partition by appointment_id order by completed_at, call_id) = 1
),
notes as (
    select appointment_id, min(epoch_us(called_at)) as noted_at
    from procedure_calls
    where procedure_name = 'save_clinical_note'
    group by 1
)
select appointment_id, call_id,
       case when noted_at is null then 'missing' else 'late' end as state,
       (noted_at - completed_at) // 1000000 as delay_seconds
from completions
left join notes using (appointment_id)
where noted_at is null or noted_at - completed_at > 86400000000
