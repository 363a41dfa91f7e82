"""Native Spark column expressions. Inputs are column names; no expression depends on the session time zone."""
