-- Each order id once, from its first arriving row.
select id, email, dt, funnel_id, json, loaded_at
from (select *, row_number() over (partition by id order by loaded_at) as rn from tracking_orders)
where rn = 1
