"""Jobs: SQL steps, configured ETL pipelines and the named jobs over the project tables."""
