-- Emails rewarded more than once across two daily runs.
with
{two_day_tables}
select email, count(*) as rewards, cast(sum(points) as bigint) as points, count(distinct referrer_id) as referrers
from referrals where email is not null group by email having count(*) > 1
