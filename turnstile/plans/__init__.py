"""Jobs: the fact build, refresh and maintenance jobs, and one runnable function
per job or pipeline step taking (spark, input folder)."""
