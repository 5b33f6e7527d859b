"""Column expressions shared by the jobs: tolerant parsing, calendar parts, text keys."""
