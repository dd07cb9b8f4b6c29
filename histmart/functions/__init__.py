"""Column expressions for timestamps, JSON values, creature measures and personal data."""
