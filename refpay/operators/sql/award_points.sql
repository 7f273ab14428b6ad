-- Referral points after two consecutive daily runs.
with
{two_day_tables}
select id_tracking_order, email, referrer_id, sub_category, first_paid, points, row_load_date_time from referrals
