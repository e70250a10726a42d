with sold as (
    select t.album_id, t.genre_id, coalesce(l.quantity * l.unit_price, 0) as amount
    from invoice_line l
    join invoice i on i.invoice_id = l.invoice_id and i.billing_country = 'USA'
    join track t on t.track_id = l.track_id
    join genre g on g.genre_id = t.genre_id
), best as (
    select genre_id from sold group by genre_id order by sum(amount) desc, genre_id limit 3
), albums as (
    select album_id, sum(amount) as album_sales from sold where genre_id in (from best) group by album_id
), ranked as (
    select b.label_id, row_number() over (partition by b.label_id order by s.album_sales desc, s.album_id) as pick,
           b.name as label_name, s.album_id, a.title as album_title, r.name as artist_name, s.album_sales
    from albums s
    join album a on a.album_id = s.album_id
    join artist r on r.artist_id = a.artist_id
    join album_label m on m.album_id = s.album_id
    join record_label b on b.label_id = m.label_id
    where b.joined_on > date '2021-01-01' and b.joined_on <= date '2022-01-01'
)
select * from ranked where pick <= 3
