-- Every stored invoice line.
select invoice_id, track_id, unit_price, quantity from invoice_line
