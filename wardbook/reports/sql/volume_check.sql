-- Row counts of the business tables against the minimum of 100.
select *, case when records < 100 then 'Needs more data' else 'OK' end as status
from (values
    ('departments', (select count(*) from departments)),
    ('doctors', (select count(*) from doctors)),
    ('patients', (select count(*) from patients)),
    ('appointments', (select count(*) from appointments)),
    ('billing', (select count(*) from billing)),
    ('clinical_notes', (select count(*) from clinical_notes)),
    ('treatment_records', (select count(*) from treatment_records)),
    ('lab_results', (select count(*) from lab_results))
) as sizes(table_name, records)
