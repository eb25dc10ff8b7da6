"""Jobs that read and write stored tables: reports, loads and archive maintenance."""
