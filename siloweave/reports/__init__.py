"""Usage reports for account managers and operators."""
