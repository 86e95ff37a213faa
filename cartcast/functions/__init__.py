"""Column expressions. All use only built-in Spark functions, and none triggers a job."""
