"""Column expressions over node ids, lineages, bytes and time. All of them run inside the JVM."""
