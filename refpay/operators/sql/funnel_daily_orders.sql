-- Per funnel and local day: orders, distinct buyers and affiliate-tagged orders, copies once.
with rows as (
    select distinct * from tracking_orders
),
tagged as (
    select *, case when json_valid(json) then json_extract_string(json, '$.purchase.contact.cart_affiliate_id') end as raw
    from rows
)
select funnel_id, cast(dt as date) as day,
    count(*) as orders,
    count(distinct nullif(lower(regexp_replace(email, '^\s+|\s+$', '', 'g')), '')) as buyers,
    count(*) filter (where contains(raw, 'affiliate_id') and nullif(string_split(raw, '"')[4], '') is not null) as tagged
from tagged
group by all
