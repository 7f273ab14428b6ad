-- Per distinct order id: does the affiliate text mention affiliate_id, and its positional referrer.
with raw as (
    select distinct id,
        case when json_valid(json) then json_extract_string(json, '$.purchase.contact.cart_affiliate_id') end as raw
    from tracking_orders
)
select id,
    contains(raw, 'affiliate_id') as mentions,
    case when contains(raw, 'affiliate_id') then nullif(string_split(raw, '"')[4], '') end as referrer_id
from raw
