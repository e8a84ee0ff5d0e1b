-- Numeric readings, each beside the previous one of its series.
with members as (
    select lab_id, patient_id, test_date, test_type,
           unnest(map_entries((body -> '$.results')::map(varchar, json)), recursive := true)
    from (select *, try_cast(document as json) as body from lab_results)
    where json_type(body, '$.results') = 'OBJECT'
),
readings as (
    select * replace (value::double as value) from members
    where json_type(value) in ('BIGINT', 'UBIGINT', 'DOUBLE')
)
select lab_id, key as analyte, patient_id, test_date, value,
       lag(value) over series as previous_value,
       (test_date - lag(test_date) over series)::int as days_since_previous
from readings
window series as (partition by patient_id, key, rtrim(lower(strip_accents(test_type)), ' ')
                  order by test_date, lab_id)
