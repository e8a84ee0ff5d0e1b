-- Distinct calls and their further copies per UTC hour and procedure.
select strftime(make_timestamp(epoch_us(called_at)), '%Y-%m-%d %H:00') as hour_start,
       procedure_name,
       count(distinct call_id) as calls,
       count(*) - count(distinct call_id) as redeliveries
from procedure_calls
group by 1, 2
