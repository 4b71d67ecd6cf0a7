"""Employee reports: salaries, salary history, reporting lines and listings."""
