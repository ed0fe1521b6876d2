"""Analysis of collector output: page outcomes, search resume offsets and observed fields."""
