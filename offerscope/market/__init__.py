"""Job market analytics: skills, salaries, employers, geography and the offer lifecycle."""
