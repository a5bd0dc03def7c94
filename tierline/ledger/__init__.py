"""The run ledger: audit logging and reporting for runs, loads and errors."""
