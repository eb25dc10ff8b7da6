SELECT * FROM windows_across_restart
WHERE end_ms <= (SELECT max("timestamp") - 120000 FROM timed_messages)
