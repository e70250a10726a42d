-- Revenue per genre id and invoice year, with last year's revenue and the change in percent.
with per_year as (
    select ge.genre_id, ge.name as genre_name, year(inv.invoice_date) as year,
           sum(li.quantity * li.unit_price) as revenue
    from invoice_line li
    join invoice inv on inv.invoice_id = li.invoice_id
    join track tr on tr.track_id = li.track_id
    join genre ge on ge.genre_id = tr.genre_id
    where inv.invoice_date is not null
    group by ge.genre_id, ge.name, year(inv.invoice_date)
)
select now.genre_id, now.genre_name, cast(now.year as integer) as year,
       cast(now.revenue as decimal(38,2)) as revenue,
       cast(before.revenue as decimal(38,2)) as previous_revenue,
       (now.revenue - before.revenue)::double / nullif(before.revenue, 0)::double * 100 as growth_percent
from per_year now
left join per_year before on before.genre_id = now.genre_id and before.year = now.year - 1
