-- Subscriptions with several distinct plans: first plan, current plan and its category.
with per_sub as (
    select subscription_id,
        count(distinct plan_id) as plans,
        arg_min(plan_id, (created, plan_id)) as first_plan,
        arg_max(plan_id, (created, plan_id, id)) as last_plan
    from subscription_item
    group by subscription_id
    having count(distinct plan_id) >= 2
),
dims as (
    select product, max(sub_category) as sub_category
    from dim_products where subscription_type = 'subscription'
    group by product
)
select p.subscription_id, p.plans, p.first_plan, p.last_plan, d.sub_category as last_category
from per_sub p left join dims d on p.last_plan = d.product
