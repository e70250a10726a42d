with spans as (
    select customer_id, min(invoice_date) as first_time, max(invoice_date) as last_time from invoice group by customer_id
), periods as (
    select promotion_id, country, true as during, starts_on as low, ends_on as high from promotion where starts_on <= ends_on
    union all
    select promotion_id, country, false, starts_on - (ends_on - starts_on + 1)::int, starts_on - 1
    from promotion where starts_on <= ends_on
), found as (
    select p.promotion_id, p.during, i.total,
           case when i.invoice_date = f.first_time and s.customer_id is not null then i.customer_id end as newcomer,
           f.last_time > f.first_time as back
    from periods p
    join invoice i on cast(i.invoice_date as date) between p.low and p.high and (p.country is null or p.country = i.billing_country)
    left join spans f on f.customer_id = i.customer_id
    left join shopper s on s.customer_id = i.customer_id
), summed as (
    select promotion_id,
           coalesce(sum(total) filter (not during), 0) as spend_before, coalesce(sum(total) filter (during), 0) as spend_during,
           count(distinct newcomer) filter (not during) as new_before, count(distinct newcomer) filter (during) as new_during,
           count(distinct newcomer) filter (not during and back) as retained_before,
           count(distinct newcomer) filter (during and back) as retained_during
    from found group by promotion_id
)
select p.promotion_id, p.name, coalesce(spend_before, 0) as spend_before, coalesce(spend_during, 0) as spend_during,
       100.0 * cast(spend_during - spend_before as double) / nullif(spend_before, 0) as spend_change_pct,
       coalesce(new_before, 0) as new_before, coalesce(new_during, 0) as new_during,
       coalesce(retained_before, 0) as retained_before, coalesce(retained_during, 0) as retained_during
from promotion p left join summed using (promotion_id)
