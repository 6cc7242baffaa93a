"""Column expressions shared by the jobs: search, name keys, money, stock bands, periods."""
