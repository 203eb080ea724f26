"""Column expressions: parsers, formatters and codecs that run entirely in the JVM."""
