-- Per distinct order id: the affiliate code read by its field name.
with raw as (
    select distinct id,
        case when json_valid(json) then json_extract_string(json, '$.purchase.contact.cart_affiliate_id') end as raw
    from tracking_orders
)
select id,
    case when json_valid(raw) then nullif(json_extract_string(raw, '$.affiliate_id'), '') end as referrer_id
from raw
