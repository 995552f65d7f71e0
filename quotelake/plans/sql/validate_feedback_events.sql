SELECT line_id, len(faults) = 0 AS is_valid, faults FROM {{feedback}}
