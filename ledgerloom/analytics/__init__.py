"""Reports on accounts, balances, spending and merchants, computed from the Silver facts and history."""
