-- Recorded heart rates. The mean is rounded half up by integer division.
with rates as (
    select try_cast(regexp_extract(body ->> '$.vitals.heart_rate_bpm', '^[0-9]{1,9}$') as int)
               as bpm
    from (select *, try_cast(document as json) as body from clinical_notes)
    where json_exists(body, '$.vitals.heart_rate_bpm')
)
select count(*) as notes_with_heart_rate,
       (((20 * sum(bpm) + count(bpm)) // nullif(2 * count(bpm), 0))::bigint * 0.1)::decimal(11, 1)
           as average_heart_rate,
       min(bpm) as min_heart_rate,
       max(bpm) as max_heart_rate
from rates
