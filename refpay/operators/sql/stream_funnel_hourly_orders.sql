-- Distinct order ids per funnel and local hour.
select funnel_id, date_trunc('hour', dt) as hour, count(distinct id) as orders
from tracking_orders
group by all
