-- Buyers whose attributed orders name several affiliates: first- and last-touch winners.
with attributed as (
    select distinct
        id as id_tracking_order,
        lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) as email,
        dt + interval 7 hour as dt,
        nullif(string_split(case when json_valid(json) then json_extract_string(json, '$.purchase.contact.cart_affiliate_id') end, '"')[4], '') as referrer_id
    from tracking_orders
    where funnel_id = '4417'
      and case when json_valid(json) then json_extract_string(json, '$.purchase.contact.cart_affiliate_id') end like '%affiliate_id%'
)
select email,
    arg_min(referrer_id, (dt, id_tracking_order)) as first_referrer,
    arg_max(referrer_id, (dt, id_tracking_order)) as last_referrer,
    count(distinct referrer_id) as referrers,
    count(*) as orders
from attributed
where referrer_id is not null and email is not null
group by email
having count(distinct referrer_id) >= 2
