SELECT DISTINCT ON (review_id)
    review_id,
    order_id,
    as_whole_number(r.review_score) AS review_score,
    review_comment_title,
    review_comment_message,
    as_time(review_creation_date) AS review_created_at,
    as_time(review_answer_timestamp) AS review_answered_at,
    _loaded_at AS ingested_at,
    _source_file AS source_file
FROM raw_order_reviews r
WHERE review_id IS NOT NULL AND order_id IS NOT NULL
ORDER BY ingested_at DESC, 2 DESC, 3 DESC, 4 DESC, 5 DESC, 6 DESC, 7 DESC, source_file DESC
