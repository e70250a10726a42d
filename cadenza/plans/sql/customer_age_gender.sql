with spent as (
    select customer_id, count(*) as n, sum(total) as spend, count(total) as priced from invoice group by customer_id
)
select s.country, lower(trim(d.gender)) as gender,
       cast(floor((2022 - year(d.birthdate)) / 10.0) * 10 as int) as age_band,
       count(*) as customers, count(i.n) as buyers, coalesce(sum(i.n), 0) as invoices, sum(i.spend) as total_spend,
       cast(sum(i.spend) as double) / nullif(sum(i.priced), 0) as average_order_value
from shopper s
left join shopper_detail d on d.customer_id = s.customer_id
left join spent i on i.customer_id = s.customer_id
group by all
