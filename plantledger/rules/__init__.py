"""Business rules for message filtering, field interpretation and costing."""
