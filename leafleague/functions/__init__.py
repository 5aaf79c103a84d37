"""Column expressions for the auction calendar, decimal amounts, and number formatting."""
