-- References that point nowhere.
select 'history_customer' as check_name, count(*) as missing
from (select distinct customer_id from subscription_history) h
where not exists (select 1 from billing_customer c where c.id = h.customer_id)
union all
select 'item_plan', count(*)
from (select distinct plan_id from subscription_item) i
where not exists (select 1 from dim_products p where p.product = i.plan_id)
union all
select 'invoice_subscription', count(*)
from (select distinct subscription_id from invoice where subscription_id is not null) v
where not exists (select 1 from subscription_history h where h.id = v.subscription_id)
union all
select 'subscription_without_item', count(*)
from (select distinct id from subscription_history) h
where not exists (select 1 from subscription_item i where i.subscription_id = h.id)
