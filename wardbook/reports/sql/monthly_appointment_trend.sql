-- Appointments and their outcomes in the earliest 24 months.
select strftime(appointment_date, '%Y-%m') as appointment_month,
       count(*) as appointments,
       count(*) filter (status = 'Completed') as completed,
       count(*) filter (status = 'Cancelled') as cancelled,
       count(*) filter (status = 'No-show') as no_show
from appointments
group by 1
qualify row_number() over (order by min(appointment_date)) <= 24
