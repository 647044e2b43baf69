"""Column expressions shared by the jobs: text folding and tokens, number parsing, projection."""
