"""Column expressions. All but the canonical JSON helper run inside the JVM."""
