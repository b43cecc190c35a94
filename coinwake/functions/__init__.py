"""Column expressions and their supporting codecs."""
