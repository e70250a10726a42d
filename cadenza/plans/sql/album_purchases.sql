-- Invoices buying exactly all tracks of one album, against all other invoices with track lines.
with bought as (
    select distinct li.invoice_id, t.track_id, t.album_id
    from invoice_line li join track t on t.track_id = li.track_id
),
per_invoice as (
    select invoice_id,
           count(distinct track_id) as tracks,
           count(distinct album_id) as albums,
           count(*) filter (where album_id is null) as no_album,
           min(album_id) as album_id
    from bought
    group by invoice_id
),
album_size as (
    select album_id, count(distinct track_id) as album_tracks
    from track
    where album_id is not null and track_id is not null
    group by album_id
),
typed as (
    select case when p.albums = 1 and p.no_album = 0 and p.tracks = s.album_tracks
                then 'whole album' else 'individual tracks' end as purchase_type
    from per_invoice p left join album_size s on s.album_id = p.album_id
)
select purchase_type, count(*) as invoices,
       count(*)::double / (select count(*) from per_invoice) as share
from typed
group by purchase_type
