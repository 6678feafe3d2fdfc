-- Typed records of usable responses that hold no unreadable bound.
SELECT * FROM typed_response_records
WHERE response_id NOT IN (SELECT response_id FROM typed_response_records
                          WHERE (from_text IS NOT NULL AND from_ts IS NULL)
                             OR (to_text IS NOT NULL AND to_ts IS NULL))
