-- Both rule tables in one typed listing.
select 'points' as kind, sub_category as name, cast(null as bigint) as level, cast(null as bigint) as threshold, points as amount
from point_rules
union all
select 'credits', null, level, points, credits from credit_tiers
