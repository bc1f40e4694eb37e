"""Business rules, parsing and text cleaning as native Column expressions."""
