"""Column expressions shared by the jobs. All run in the JVM and return null for invalid input."""
