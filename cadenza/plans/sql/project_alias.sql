-- Each invoice line with its amount and a constant source tag.
select invoice_id, track_id, quantity * unit_price as amount, 'line' as source from invoice_line
