-- Every ledger row after two consecutive daily runs.
with
{two_day_tables}
select * from ledger
