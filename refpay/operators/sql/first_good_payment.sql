-- Matched trials whose subscription has qualifying paid invoices.
with matches as (
{match_trial_subscription}
)
select m.id_tracking_order, min(i.due_date) as first_paid, count(*) as n_paid
from matches m
join invoice i on i.subscription_id = m.subscription_id_mm and i.status = 'paid' and i.subtotal > 40
group by m.id_tracking_order
