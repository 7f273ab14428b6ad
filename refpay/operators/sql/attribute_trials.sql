-- First affiliate-attributed order per normalised email in the rewarded funnel.
with attributed as (
    select distinct
        id as id_tracking_order,
        lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) as email,
        email as email_orig,
        dt + interval 7 hour as dt,
        nullif(string_split(case when json_valid(json) then json_extract_string(json, '$.purchase.contact.cart_affiliate_id') end, '"')[4], '') as referrer_id,
        json
    from tracking_orders
    where funnel_id = '4417'
      and case when json_valid(json) then json_extract_string(json, '$.purchase.contact.cart_affiliate_id') end like '%affiliate_id%'
),
ranked as (
    select *, row_number() over (partition by email order by dt, id_tracking_order) as rn
    from attributed
    where referrer_id is not null
)
select
    id_tracking_order,
    email,
    email_orig,
    dt,
    md5(coalesce(email, '_dbt_utils_surrogate_key_null_') || '-' || cast(cast(dt as date) as varchar)) as uq_email_created,
    json_extract_string(json, '$.purchase.subscription_id') as subscription_id,
    referrer_id,
    json
from ranked
where rn = 1
