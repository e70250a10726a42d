-- Spend per billing country.
select billing_country, cast(sum(total) as decimal(38,2)) as total_spend from invoice group by billing_country
