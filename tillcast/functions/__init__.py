"""Column expressions shared by the operators. Nothing here reads data or triggers a Spark job."""
