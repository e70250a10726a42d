with fitting as (
    select i.invoice_id, p.promotion_id, i.invoice_date::date - p.starts_on as days_since_start, i.invoice_date::date <= p.ends_on as still_running,
           row_number() over (partition by i.invoice_id order by p.starts_on desc, p.promotion_id) as nth
    from invoice i
    join promotion p on p.starts_on <= i.invoice_date::date and (p.country is null or p.country = i.billing_country)
)
select i.invoice_id, f.promotion_id, f.days_since_start::int as days_since_start, f.still_running
from invoice i left join fitting f on f.invoice_id = i.invoice_id and f.nth = 1
