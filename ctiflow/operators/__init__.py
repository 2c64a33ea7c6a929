"""De-duplication, loading, accounting, quality checks and profiles."""
