"""Job spec definitions, job execution and process logging."""
