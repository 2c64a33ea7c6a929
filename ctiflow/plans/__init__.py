"""Star schema, trend questions and exploratory reports over the store."""
