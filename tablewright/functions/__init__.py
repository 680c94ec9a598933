"""Column expressions. They start no job, so they work on streams as well as on tables."""
