, r AS (SELECT row_number() OVER () AS id, * FROM revs WHERE review_score IS NOT NULL),
w AS (
  SELECT DISTINCT id, review_score, lower(unnest(list_concat(
    regexp_extract_all(coalesce(review_comment_title, ''), '\p{L}[\p{L}\p{M}]*'),
    regexp_extract_all(coalesce(review_comment_message, ''), '\p{L}[\p{L}\p{M}]*')))) AS word
  FROM r)
SELECT word, count(*) AS reviews, count(*) FILTER (WHERE review_score <= 2) AS negative_reviews,
       CAST((20000 * count(*) FILTER (WHERE review_score <= 2) + count(*)) // (2 * count(*)) * 0.0001 AS DECIMAL(12,4)) AS negative_rate
FROM w GROUP BY word
