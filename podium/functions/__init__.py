"""Column expressions for the shop's text, number and label rules."""
