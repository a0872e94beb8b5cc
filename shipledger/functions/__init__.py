"""Column expressions that several jobs share. All of them are built-in and run in the JVM."""
