"""SQL expressions for account-level bookkeeping rules."""

from collections.abc import Sequence

# Balance sheet side codes. These are Cyrillic capitals, so a Latin "A" matches neither.
ASSET = "А"
LIABILITY = "П"

# Currency codes of the rouble, before and after its redenomination.
ROUBLE_CODES = ("810", "643")

LEDGER_ACCOUNT_DIGITS = 5


def ledger_account(account_number: str) -> str:
    """Extract the chart-of-accounts code from an account number."""
    return f"left({account_number}, {LEDGER_ACCOUNT_DIGITS})"


def is_rouble(currency_code: str, rouble_codes: Sequence[str] = ROUBLE_CODES) -> str:
    """Check whether an account is denominated in roubles. A null code counts as foreign."""
    return f"nvl({currency_code} in ({', '.join(map(repr, rouble_codes))}), false)"


def side_sign(char_type: str) -> str:
    """Return the sign a debit applies to the balance: 1 for assets, -1 for liabilities, else 0."""
    return (
        f"case {char_type} when '{ASSET}' then 1 when '{LIABILITY}' then -1 else 0 end"
    )


def signed_movement(sign: str, debit: str, credit: str) -> str:
    """Compute the net balance change from a debit and a credit, given the account's sign."""
    return f"case {sign} when 1 then {debit} - {credit} when -1 then {credit} - {debit} else 0 end"
