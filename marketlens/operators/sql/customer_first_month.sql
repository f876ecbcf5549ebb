SELECT customer_unique_id, min(month) AS cohort_month FROM morders GROUP BY customer_unique_id
