-- Each referrer's latest ledger totals after two daily runs.
with
{two_day_tables}
select referrer_id, arg_max(credits_agg_new, row_load_date_time) as credits_agg_old,
    arg_max(points_agg_new, row_load_date_time) as points_agg_old, max(row_load_date_time) as row_load_date_time
from ledger group by referrer_id
