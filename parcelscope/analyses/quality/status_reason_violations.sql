-- Attempts whose status and reason disagree; null if there are no attempts.
SELECT sum((status = 'delivered' AND failure_reason NOTNULL)::INT)::BIGINT AS delivered_with_reason,
       sum((status = 'failed' AND failure_reason ISNULL)::INT)::BIGINT AS failed_without_reason
FROM delivery_attempts
