"""Column expressions shared by the jobs: typing and text cleaning."""
