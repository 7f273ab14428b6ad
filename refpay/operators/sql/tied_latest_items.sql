-- Subscriptions whose latest plan lines tie on creation time.
with latest as (
    select * from subscription_item si
    where created = (select max(created) from subscription_item s2 where s2.subscription_id = si.subscription_id)
)
select subscription_id, count(*) as tied, count(distinct plan_id) as plans, max(plan_id) as chosen_plan
from latest
group by subscription_id
having count(*) >= 2
