"""Run orchestration: which sources and tables are coded, in what order, and how the results are published."""
