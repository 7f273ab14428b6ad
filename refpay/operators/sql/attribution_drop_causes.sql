-- Rewarded-funnel orders by month and the first reason they carry no usable affiliate.
with rows as (
    select distinct * from tracking_orders where funnel_id = '4417'
),
parsed as (
    select dt, coalesce(json_valid(json), false) as valid,
        case when json_valid(json) then json_extract_string(json, '$.purchase.contact.cart_affiliate_id') end as raw
    from rows
)
select cast(date_trunc('month', dt) as date) as month,
    case
        when not valid then 'bad_json'
        when raw is null then 'no_field'
        when not contains(raw, 'affiliate_id') then 'no_mention'
        when nullif(string_split(raw, '"')[4], '') is null then 'empty_referrer'
        else 'attributed'
    end as cause,
    count(*) as orders
from parsed
group by all
