-- Referrers after two consecutive daily runs.
with
{two_day_tables}
select referrer_id, row_load_date_time from referrers
