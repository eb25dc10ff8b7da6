SELECT * FROM windows_across_restart
