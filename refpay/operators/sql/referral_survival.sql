-- Per referrer: rewarded referrals whose subscription ended within 30, 90 and 180 days.
with status as (
{qualify_trials}
),
referrals as (
    select s.* from status s join point_rules p on s.sub_category = p.sub_category where s.is_good_referral = 1
),
state as (
{subscription_current_state}
)
select r.referrer_id, count(*) as referrals,
    count(*) filter (where st.end_date is not null and st.end_date - r.created_date_mm <= interval 30 day) as ended_30,
    count(*) filter (where st.end_date is not null and st.end_date - r.created_date_mm <= interval 90 day) as ended_90,
    count(*) filter (where st.end_date is not null and st.end_date - r.created_date_mm <= interval 180 day) as ended_180
from referrals r left join state st on st.id = r.subscription_id_mm
group by r.referrer_id
