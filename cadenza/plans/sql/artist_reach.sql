-- Distinct buyers, billing countries, units and line revenue per artist.
with per_artist as (
    select al.artist_id,
           count(distinct inv.customer_id) as buyers,
           count(distinct inv.billing_country) as countries,
           cast(sum(li.quantity) as bigint) as units,
           cast(sum(li.quantity * li.unit_price) as decimal(38,2)) as revenue
    from invoice_line li
    join invoice inv on inv.invoice_id = li.invoice_id
    join track tr on tr.track_id = li.track_id
    join album al on al.album_id = tr.album_id
    group by al.artist_id
)
select p.artist_id, ar.name as artist_name, p.buyers, p.countries, p.units, p.revenue
from per_artist p join artist ar on ar.artist_id = p.artist_id
