"""Jobs that analyze time-ordered user events."""
