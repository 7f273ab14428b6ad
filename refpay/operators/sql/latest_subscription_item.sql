-- Each subscription's most recently created plan line.
select subscription_id, id, plan_id, created
from (
    select *, row_number() over (partition by subscription_id order by created desc, plan_id desc, id desc) as rn
    from subscription_item
)
where rn = 1
