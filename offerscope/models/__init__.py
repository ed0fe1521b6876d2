"""Models trained on offers to estimate salaries, occupations, roles, profiles and demand."""
