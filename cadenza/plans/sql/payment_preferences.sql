with paid as (
    select s.customer_id, s.country, lower(trim(p.method)) as method, count(*) as n, coalesce(sum(p.amount), 0) as amount
    from payment p join invoice i using (invoice_id) join shopper s on s.customer_id = i.customer_id
    group by all
), placed as (
    select *, row_number() over (partition by customer_id order by n desc, amount desc, method asc nulls last) as place from paid
)
select country, method, sum(n) as payments, sum(amount) as paid, count(*) as customers,
       count(*) filter (place = 1) as preferred_by,
       100.0 * sum(n) / sum(sum(n)) over (partition by country) as payment_share
from placed group by country, method
