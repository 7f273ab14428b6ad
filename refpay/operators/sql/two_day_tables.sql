-- Tables of two consecutive daily runs (2025-01-01 05:00 sees orders loaded before the new
-- year, 2025-01-02 05:00 sees all), written as common table expressions for other statements.
status1 as (
    with tracking_orders as (select * from main.tracking_orders where loaded_at < timestamp '2025-01-01 00:00:00')
    select * from ({qualify_trials})
),
status2 as (select * from ({qualify_trials})),
referrers as (
    select referrer_id, min(run_ts) as row_load_date_time
    from (
        select distinct referrer_id, timestamptz '2025-01-01 05:00:00+00' as run_ts from status1
        union all
        select distinct referrer_id, timestamptz '2025-01-02 05:00:00+00' from status2
    )
    where referrer_id is not null
    group by referrer_id
),
referrals1 as (
    select s.*, p.points, timestamptz '2025-01-01 05:00:00+00' as row_load_date_time
    from status1 s join point_rules p on s.sub_category = p.sub_category
    where s.is_good_referral = 1
),
referrals as (
    select * from referrals1
    union all
    select s.*, p.points, timestamptz '2025-01-02 05:00:00+00'
    from status2 s join point_rules p on s.sub_category = p.sub_category
    where s.is_good_referral = 1 and s.id_tracking_order not in (select id_tracking_order from referrals1)
),
referrers1 as (select distinct referrer_id from status1 where referrer_id is not null),
totals1 as (
    select r.referrer_id, sum(f.points) as points from referrers1 r join referrals1 f on r.referrer_id = f.referrer_id group by 1
),
credits1 as (
    select md5(t.referrer_id || '-' || cast(c.level as varchar)) as pk, t.referrer_id, c.level, c.points, c.credits,
        timestamptz '2025-01-01 05:00:00+00' as row_load_date_time
    from totals1 t join credit_tiers c on t.points >= c.points
),
totals2 as (
    select r.referrer_id, sum(f.points) as points from referrers r join referrals f on r.referrer_id = f.referrer_id group by 1
),
credits as (
    select * from credits1
    union all
    select md5(t.referrer_id || '-' || cast(c.level as varchar)), t.referrer_id, c.level, c.points, c.credits,
        timestamptz '2025-01-02 05:00:00+00'
    from totals2 t join credit_tiers c on t.points >= c.points
    where md5(t.referrer_id || '-' || cast(c.level as varchar)) not in (select pk from credits1)
),
ledger1 as (
    select md5(r.referrer_id || '-' || '2025-01-01 05:00:00.000000') as pk, r.referrer_id,
        c.v as credits_agg_new, cast(0 as bigint) as credits_agg_old, c.v as credits,
        p.v as points_agg_new, cast(0 as bigint) as points_agg_old, p.v as points,
        timestamptz '2025-01-01 05:00:00+00' as row_load_date_time
    from referrers1 r
    left join (select referrer_id, cast(sum(credits) as bigint) as v from credits1 group by 1) c on r.referrer_id = c.referrer_id
    left join (select referrer_id, cast(sum(points) as bigint) as v from referrals1 group by 1) p on r.referrer_id = p.referrer_id
    where c.v > 0 or p.v > 0
),
ledger as (
    select * from ledger1
    union all
    select md5(r.referrer_id || '-' || '2025-01-02 05:00:00.000000'), r.referrer_id,
        c.v, l.credits_agg_new, c.v - coalesce(l.credits_agg_new, 0),
        p.v, l.points_agg_new, p.v - coalesce(l.points_agg_new, 0),
        timestamptz '2025-01-02 05:00:00+00'
    from referrers r
    left join ledger1 l on r.referrer_id = l.referrer_id
    left join (select referrer_id, cast(sum(credits) as bigint) as v from credits group by 1) c on r.referrer_id = c.referrer_id
    left join (select referrer_id, cast(sum(points) as bigint) as v from referrals group by 1) p on r.referrer_id = p.referrer_id
    where c.v - coalesce(l.credits_agg_new, 0) > 0 or p.v - coalesce(l.points_agg_new, 0) > 0
)
