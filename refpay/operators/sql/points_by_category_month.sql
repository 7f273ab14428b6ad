-- Points awarded per category and trial month after a first run.
with status as (
{qualify_trials}
)
select cast(date_trunc('month', s.dt) as date) as month, s.sub_category, count(*) as referrals, cast(sum(p.points) as bigint) as points
from status s join point_rules p on s.sub_category = p.sub_category
where s.is_good_referral = 1
group by all
