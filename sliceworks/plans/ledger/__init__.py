"""The run ledger: one row per workflow and logical date."""
