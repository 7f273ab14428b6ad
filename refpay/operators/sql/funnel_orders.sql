-- Orders of the rewarded funnel, exact text match on the funnel id.
select id, email, dt, funnel_id, json
from tracking_orders
where funnel_id = '4417'
