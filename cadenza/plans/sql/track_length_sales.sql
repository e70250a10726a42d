-- Catalog tracks, tracks sold, units and line revenue per whole minute of track length.
with sold as (
    select track_id, count(*) as lines, sum(quantity) as units, sum(quantity * unit_price) as revenue
    from invoice_line
    where track_id is not null
    group by track_id
)
select cast(floor(t.milliseconds / 60000) as integer) as minutes,
       count(*) as tracks,
       count(s.lines) as tracks_sold,
       cast(coalesce(sum(s.units), 0) as bigint) as units,
       cast(coalesce(sum(s.revenue), 0) as decimal(38,2)) as revenue
from track t left join sold s on s.track_id = t.track_id
group by 1
