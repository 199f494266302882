"""Column expressions shared by the jobs: text comparison and date rules."""
