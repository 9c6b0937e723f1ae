"""Column expressions shared by the loads, marts and reports. All use Spark built-in functions."""
