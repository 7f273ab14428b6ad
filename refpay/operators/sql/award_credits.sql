-- Tier credits after two consecutive daily runs.
with
{two_day_tables}
select pk, referrer_id, level, points, credits, row_load_date_time from credits
