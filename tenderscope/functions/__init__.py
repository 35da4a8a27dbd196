"""Column-expression helpers shared by the jobs; all run inside the JVM."""
