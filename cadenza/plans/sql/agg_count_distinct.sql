-- Distinct buyers and billing cities per billing country.
select billing_country, count(distinct customer_id) as buyers, count(distinct billing_city) as cities
from invoice group by billing_country
