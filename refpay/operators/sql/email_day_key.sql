-- Same-person, same-day match keys of orders (shifted to UTC) and subscription versions.
with orders as (
    select distinct 'order' as source, cast(id as varchar) as row_id,
        lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) as email_norm,
        cast(dt + interval 7 hour as date) as day
    from tracking_orders
),
versions as (
    select distinct 'subscription' as source, h.id || '|' || cast(epoch_us(h.created) as varchar) as row_id,
        lower(regexp_replace(c.email, '^\s+|\s+$', '', 'g')) as email_norm,
        cast(timezone('UTC', h.created) as date) as day
    from (select distinct id, created, customer_id from subscription_history) h
    left join billing_customer c on h.customer_id = c.id
),
both_sides as (select * from orders union all select * from versions)
select source, row_id, email_norm, day,
    md5(coalesce(email_norm, '_dbt_utils_surrogate_key_null_') || '-' || cast(day as varchar)) as match_key
from both_sides
