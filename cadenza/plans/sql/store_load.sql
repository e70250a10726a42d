-- Stored rows per store table.
select 'genre' as table_name, count(*) as row_count from genre
union all select 'artist', count(*) from artist
union all select 'album', count(*) from album
union all select 'track', count(*) from track
union all select 'employee', count(*) from employee
union all select 'shopper', count(*) from shopper
union all select 'invoice', count(*) from invoice
union all select 'invoice_line', count(*) from invoice_line
