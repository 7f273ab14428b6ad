-- Per build run: the chat notification or the scheduler error it causes.
with per_run as (
    select run_id, count(*) as nodes,
        nullif(coalesce(string_agg(node_name || ': ' || coalesce(message, '') || chr(10), '' order by position) filter (where status in ('error', 'fail', 'warn')), ''), '') as message
    from run_nodes group by run_id
),
alerts as (
    select r.run_id,
        case
            when r.success and p.message is not null then 'notify'
            when not r.success and p.message is not null then 'raise'
            when r.success and coalesce(p.nodes, 0) = 0 then 'raise'
        end as kind,
        case
            when r.success and p.message is not null then 'reward build:' || chr(10) || p.message
            when not r.success and p.message is not null then p.message
            when r.success and coalesce(p.nodes, 0) = 0 then 'No results from build run'
        end as text
    from build_runs r left join per_run p on r.run_id = p.run_id
)
select * from alerts where kind is not null
