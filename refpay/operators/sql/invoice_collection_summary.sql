-- Per subscription: invoices by outcome, paid total and first qualifying due date.
select
    subscription_id,
    count(*) as invoices,
    count(*) filter (where status = 'paid') as paid,
    count(*) filter (where status = 'paid' and subtotal > 40) as qualifying,
    count(*) filter (where status in ('open', 'uncollectible')) as unpaid,
    count(*) filter (where status not in ('paid', 'open', 'uncollectible')) as other,
    cast(coalesce(sum(subtotal) filter (where status = 'paid'), 0) as bigint) as paid_total,
    min(due_date) filter (where status = 'paid' and subtotal > 40) as first_qualifying_due
from invoice
where subscription_id is not null
group by subscription_id
