-- Every credit tier each referrer's points total reaches, inclusive.
with totals as (
{first_run_rewards}
)
select t.referrer_id, c.level, c.points as tier_points, c.credits, t.points as total
from totals t join credit_tiers c on t.points >= c.points
