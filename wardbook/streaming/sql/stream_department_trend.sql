-- Appointments and their outcomes per department and month.
select department_id, strftime(appointment_date, '%Y-%m') as appointment_month,
       count(*) as appointments,
       count(*) filter (status = 'Completed') as completed,
       count(*) filter (status = 'Cancelled') as cancelled,
       count(*) filter (status = 'No-show') as no_show
from appointments
join doctors using (doctor_id)
group by 1, 2
