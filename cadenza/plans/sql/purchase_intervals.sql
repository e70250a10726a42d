-- Per buying customer: mean, median and longest days between consecutive dated invoices.
with buyers as (
    select distinct inv.customer_id
    from invoice inv join shopper sh on sh.customer_id = inv.customer_id
),
dated as (
    select inv.customer_id, cast(inv.invoice_date as date) as day
    from invoice inv join buyers b on b.customer_id = inv.customer_id
    where inv.invoice_date is not null
),
gaps as (
    select customer_id, date_diff('day', lag(day) over (partition by customer_id order by day), day) as gap
    from dated
),
stats as (
    select customer_id, median(gap)::double as median_gap_days, cast(max(gap) as integer) as longest_gap_days
    from gaps where gap is not null group by customer_id
),
spans as (
    select customer_id, count(*) as dated_invoices, date_diff('day', min(day), max(day)) as span
    from dated group by customer_id
)
select b.customer_id, coalesce(sp.dated_invoices, 0) as dated_invoices,
       case when sp.dated_invoices >= 2 then sp.span::double / (sp.dated_invoices - 1) end as mean_gap_days,
       st.median_gap_days, st.longest_gap_days
from buyers b
left join spans sp on sp.customer_id = b.customer_id
left join stats st on st.customer_id = b.customer_id
