-- Referrers, referrals and credits of a first daily run over all data.
with status as (
{qualify_trials}
),
referrers as (select distinct referrer_id from status where referrer_id is not null),
referrals as (
    select s.*, p.points from status s join point_rules p on s.sub_category = p.sub_category
    where s.is_good_referral = 1
),
totals as (
    select r.referrer_id, cast(sum(f.points) as bigint) as points, count(*) as n_referrals
    from referrers r join referrals f on r.referrer_id = f.referrer_id
    group by r.referrer_id
)
select * from totals
