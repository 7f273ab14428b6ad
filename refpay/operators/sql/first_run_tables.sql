-- Tables of a first daily run at 2025-01-01 05:00 over all data, as common table expressions.
fr_trials as (select * from ({attribute_trials})),
fr_status as (select * from ({qualify_trials})),
fr_referrers as (select distinct referrer_id from fr_trials where referrer_id is not null),
fr_referrals as (
    select s.*, p.points from fr_status s join point_rules p on s.sub_category = p.sub_category
    where s.is_good_referral = 1
),
fr_totals as (
    select r.referrer_id, sum(f.points) as points from fr_referrers r join fr_referrals f on r.referrer_id = f.referrer_id group by 1
),
fr_credits as (
    select md5(t.referrer_id || '-' || cast(c.level as varchar)) as pk, t.referrer_id, c.level, c.points, c.credits
    from fr_totals t join credit_tiers c on t.points >= c.points
),
fr_ledger as (
    select r.referrer_id, c.v as credits_agg_new, p.v as points_agg_new
    from fr_referrers r
    left join (select referrer_id, sum(credits) as v from fr_credits group by 1) c on r.referrer_id = c.referrer_id
    left join (select referrer_id, sum(points) as v from fr_referrals group by 1) p on r.referrer_id = p.referrer_id
    where c.v > 0 or p.v > 0
)
