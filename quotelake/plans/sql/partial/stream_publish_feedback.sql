-- Without the envelope, which holds the time of publishing. Digits beyond a double's are zeros.
SELECT line_id, coordinator_id AS message_key, level,
       CASE WHEN share < 1e15 THEN printf('%.6f', share)
            ELSE share::VARCHAR::DECIMAL(38, 6)::VARCHAR END AS utilization,
       reason
FROM (SELECT *, queue_size / capacity AS share FROM {{feedback}} WHERE len(faults) = 0)
