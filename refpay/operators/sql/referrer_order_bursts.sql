-- Affiliates with at least 20 attributed orders inside some one-hour span (brute force).
with attributed as (
    select distinct
        id as id_tracking_order,
        dt + interval 7 hour as dt,
        nullif(string_split(case when json_valid(json) then json_extract_string(json, '$.purchase.contact.cart_affiliate_id') end, '"')[4], '') as referrer_id
    from tracking_orders
    where funnel_id = '4417'
      and case when json_valid(json) then json_extract_string(json, '$.purchase.contact.cart_affiliate_id') end like '%affiliate_id%'
),
orders as (select * from attributed where referrer_id is not null),
bursts as (
    select o.referrer_id, o.dt, count(*) as burst
    from orders o join orders p on p.referrer_id = o.referrer_id and p.dt >= o.dt and p.dt < o.dt + interval 1 hour
    group by o.referrer_id, o.id_tracking_order, o.dt
),
best as (
    select referrer_id, max(burst) as max_burst, arg_min(dt, (-burst, dt)) as burst_start from bursts group by referrer_id
)
select b.referrer_id, b.max_burst, b.burst_start, (select count(*) from orders o where o.referrer_id = b.referrer_id) as orders
from best b
where b.max_burst >= 20
