-- After merging every captured change, the table holds each subscription's current state.
with state as (
{subscription_current_state}
)
select id, customer_id, created, end_date, status from state
