"""Column expressions: text cleaning, typed conversion, JSON access and percentages."""
