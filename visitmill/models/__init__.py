"""Training, validating and explaining the revenue and purchase models with MLlib."""
