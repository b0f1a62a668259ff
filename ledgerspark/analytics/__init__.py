"""Controls, audits and analyses on top of the ledger, its marts and its run log."""
