"""ETL jobs that move data from the landing zone through the formatted zone to the exploitation zone."""
