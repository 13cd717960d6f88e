"""Column expressions that use only Spark built-in functions and so run entirely in the JVM."""
