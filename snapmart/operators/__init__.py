"""DataFrame-to-DataFrame operators: cleaning, gold models, checks and reports."""
