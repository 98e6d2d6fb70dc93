"""Column expressions shared by the jobs: time, money, funnel stages and text parsing."""
