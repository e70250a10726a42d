-- Genres on customers' first dated invoice: customers acquired and how many of them came back.
with dated as (
    select invoice_id, customer_id, invoice_date
    from invoice
    where customer_id is not null and invoice_id is not null and invoice_date is not null
),
ranked as (
    select invoice_id, customer_id,
           row_number() over (partition by customer_id order by invoice_date, invoice_id) as rn
    from dated
),
came_back as (
    select customer_id, count(distinct invoice_id) > 1 as came_back
    from dated
    group by customer_id
),
first_genres as (
    select distinct r.customer_id, g.genre_id, g.name as genre_name
    from ranked r
    join invoice_line li on li.invoice_id = r.invoice_id
    join track t on t.track_id = li.track_id
    join genre g on g.genre_id = t.genre_id
    where r.rn = 1
)
select f.genre_id, f.genre_name, count(*) as new_customers,
       count(*) filter (where b.came_back) as returning_customers,
       (count(*) filter (where b.came_back))::double / count(*) * 100 as returning_percent
from first_genres f
join came_back b on b.customer_id = f.customer_id
group by f.genre_id, f.genre_name
