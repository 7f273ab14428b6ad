-- Ledger deltas against latest totals and award totals after two daily runs.
with
{two_day_tables},
sums as (
    select referrer_id, cast(coalesce(sum(credits), 0) as bigint) as sum_credit_deltas, cast(coalesce(sum(points), 0) as bigint) as sum_point_deltas,
        cast(coalesce(arg_max(credits_agg_new, row_load_date_time), 0) as bigint) as latest_credits,
        cast(coalesce(arg_max(points_agg_new, row_load_date_time), 0) as bigint) as latest_points
    from ledger group by referrer_id
),
awards as (
    select s.referrer_id,
        cast(coalesce((select sum(credits) from credits c where c.referrer_id = s.referrer_id), 0) as bigint) as award_credits_total,
        cast(coalesce((select sum(points) from referrals f where f.referrer_id = s.referrer_id), 0) as bigint) as award_points_total
    from sums s
)
select s.referrer_id, s.sum_credit_deltas, s.latest_credits, a.award_credits_total,
    s.sum_point_deltas, s.latest_points, a.award_points_total,
    s.sum_credit_deltas = s.latest_credits and s.latest_credits = a.award_credits_total
        and s.sum_point_deltas = s.latest_points and s.latest_points = a.award_points_total as balanced
from sums s join awards a on s.referrer_id = a.referrer_id
