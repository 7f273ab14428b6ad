-- The ledger row that first counted each rewarded order, and the invoice that qualified it.
with
{two_day_tables},
paid as (
    select subscription_id, id, row_number() over (partition by subscription_id order by due_date nulls last, id) as place
    from invoice where status = 'paid' and subtotal > 40
)
select f.id_tracking_order, f.referrer_id, f.points,
    (select min(l.row_load_date_time) from ledger l where l.referrer_id = f.referrer_id and l.row_load_date_time >= f.row_load_date_time) as ledger_time,
    p.id as invoice_id
from referrals f left join paid p on p.subscription_id = f.subscription_id_mm and p.place = 1
