"""The marketplace-orders warehouse composed from the operators: silver, gold, history,
quality reports, marts and runnable jobs."""
