"""Column expressions that use only Spark SQL built-ins and work with any session time zone or ANSI setting."""
