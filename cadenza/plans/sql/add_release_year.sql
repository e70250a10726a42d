-- The album table with a new integer column that is NULL in every row.
select album_id, title, artist_id, cast(null as integer) as release_year from album
