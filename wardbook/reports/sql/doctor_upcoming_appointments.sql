-- Appointments from the default as-of day on.
select * from appointments where appointment_date >= date '2025-07-01'
