"""Column expressions and the in-task HTML parse."""
