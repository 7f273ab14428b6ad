-- Trials whose verdict changed between a run that saw less data and one that saw everything.
with
status1 as (
    with tracking_orders as (select * from main.tracking_orders where loaded_at < timestamp '2025-01-01 00:00:00'),
         invoice as (select * from main.invoice where due_date is null or due_date < timestamptz '2025-01-01 07:00:00+00')
    select * from ({qualify_trials})
),
status2 as (select * from ({qualify_trials}))
select s2.id_tracking_order, s2.referrer_id, s1.rejection_reason as rejection_reason_1, s2.rejection_reason as rejection_reason_2
from status1 s1 join status2 s2 on s1.id_tracking_order = s2.id_tracking_order
where (s1.rejection_reason is not null and s2.is_good_referral = 1)
   or (s1.is_good_referral = 1 and s2.rejection_reason is not null)
