SELECT CAST(timezone('UTC', first_requested_at) AS DATE) AS date, count(*) AS requests,
       count(CASE WHEN succeeded AND attempts = 1 THEN 1 END) AS first_try,
       count(CASE WHEN succeeded AND attempts > 1 THEN 1 END) AS after_retry,
       count(CASE WHEN NOT succeeded THEN 1 END) AS failed,
       CAST(sum(attempts) AS BIGINT) AS attempts,
       CAST(coalesce(sum(CASE WHEN succeeded THEN record_count END), 0) AS BIGINT) AS records
FROM request_outcomes GROUP BY 1
