SELECT session_key, try_cast(split_part(date_start, 'T', 1) AS DATE) AS start_date,
       split_part(date_start, 'T', 2) AS start_time
FROM session_info
