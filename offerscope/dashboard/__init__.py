"""Dashboard metrics computed from the offer fact table."""
