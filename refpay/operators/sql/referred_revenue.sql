-- Paid invoice revenue of each affiliate's good referrals, per currency.
with status as (
{qualify_trials}
)
select s.referrer_id, i.currency,
    count(distinct s.id_tracking_order) as referrals,
    count(distinct i.id) as invoices,
    cast(sum(i.subtotal) as bigint) as revenue
from status s
join invoice i on i.subscription_id = s.subscription_id_mm and i.status = 'paid' and i.subtotal is not null
where s.is_good_referral = 1
group by all
