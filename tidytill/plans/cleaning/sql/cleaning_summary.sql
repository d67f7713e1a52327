-- uses: dedup_rows, dedup_by_key, quality_before_after
SELECT
    (SELECT count(*) FROM raw_orders) AS raw_rows,
    count(*) AS clean_rows,
    (SELECT coalesce(sum(copies - 1), 0)::BIGINT FROM dedup_rows) AS duplicate_rows,
    (SELECT coalesce(sum(versions - 1), 0)::BIGINT FROM dedup_by_key) AS duplicate_order_ids,
    (SELECT sum(missing_after)::BIGINT FROM quality_before_after) AS remaining_missing,
    count(DISTINCT customer_id) AS customer_count,
    min(order_date)::DATE AS first_order_date,
    max(order_date)::DATE AS last_order_date
FROM clean_orders
