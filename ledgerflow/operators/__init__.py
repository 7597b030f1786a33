"""DataFrame operators: staging, balances, alerts, organizations, checks and reports."""
