SELECT * FROM session_codes
