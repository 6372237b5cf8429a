"""Column expressions that read typed-in cells and format output text, all inside the JVM."""
