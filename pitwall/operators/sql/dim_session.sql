SELECT * FROM session_info
