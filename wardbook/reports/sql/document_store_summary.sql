-- Catalog entries with the size of their collection.
select collection_name, business_reason, modelling_choice, documents_stored
from document_collection_catalog
left join (values
    ('clinical_notes', (select count(*) from clinical_notes)),
    ('treatment_records', (select count(*) from treatment_records)),
    ('lab_results', (select count(*) from lab_results))
) as sizes(name, documents_stored) on name = rtrim(lower(strip_accents(collection_name)), ' ')
