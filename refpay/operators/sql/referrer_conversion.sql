-- Per affiliate: trials, good referrals, rejections by reason and conversion rate.
with status as (
{qualify_trials}
)
select referrer_id,
    count(*) as trials,
    count(*) filter (where is_good_referral = 1) as good,
    count(*) filter (where rejection_reason = 'recent_subscription') as recent,
    count(*) filter (where rejection_reason = 'no_matching_subscription') as unmatched,
    count(*) filter (where rejection_reason = 'no_good_payment') as unpaid,
    count(*) filter (where is_good_referral = 1) / count(*) as rate
from status
group by referrer_id
