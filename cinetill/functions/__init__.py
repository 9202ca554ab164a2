"""Column expressions that implement the business rules for money, dates, titles and events."""
