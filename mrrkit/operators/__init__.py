"""DataFrame -> DataFrame operators: staging, ledgers, movements, reports and checks."""
