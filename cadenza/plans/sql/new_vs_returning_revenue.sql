-- Per invoice month: customers in their first buying month and their spend, against returning customers.
with per_month as (
    select customer_id, strftime(invoice_date, '%Y-%m') as month, sum(total) as spend
    from invoice
    where customer_id is not null and invoice_date is not null
    group by 1, 2
),
firsts as (
    select customer_id, min(month) as first_month
    from per_month
    group by customer_id
)
select p.month,
       count(*) filter (where p.month = f.first_month) as new_customers,
       cast(sum(p.spend) filter (where p.month = f.first_month) as decimal(38,2)) as new_spend,
       count(*) filter (where p.month > f.first_month) as returning_customers,
       cast(sum(p.spend) filter (where p.month > f.first_month) as decimal(38,2)) as returning_spend,
       coalesce(sum(p.spend) filter (where p.month > f.first_month), 0)::double
           / nullif(sum(p.spend), 0)::double * 100 as returning_percent
from per_month p
join firsts f on f.customer_id = p.customer_id
group by p.month
