"""Column expressions. All use Spark built-in functions, so no rows are sent to Python workers."""
