"""Security code formatting, validation and exchange inference. Codes are strings to preserve leading zeros."""

from factorloom.functions.text import sql_string_list

CODE_LENGTH = 6
UNKNOWN_EXCHANGE = "UNKNOWN"

# Code prefixes for the Shanghai, Shenzhen and Beijing exchanges.
EXCHANGE_PREFIXES = {"SH": ("60", "68"), "SZ": ("00", "30"), "BJ": ("92", "4", "8")}
EXCHANGES = (*EXCHANGE_PREFIXES, UNKNOWN_EXCHANGE)


def pad_code(code: str) -> str:
    """Left-pad the code with zeros. Unlike a plain ``lpad``, this never truncates a long code."""
    code_str = f"CAST({code} AS STRING)"
    return f"if(length({code_str}) < {CODE_LENGTH}, lpad({code_str}, {CODE_LENGTH}, '0'), {code_str})"


def infer_exchange(code: str) -> str:
    """Infer the exchange from the padded code's prefix. Unrecognized prefixes and nulls map to UNKNOWN."""
    branches = " ".join(
        f"WHEN {pad_code(code)} LIKE ANY ({sql_string_list(f'{prefix}%' for prefix in prefixes)}) THEN '{exchange}'"
        for exchange, prefixes in EXCHANGE_PREFIXES.items()
    )
    return f"CASE {branches} ELSE '{UNKNOWN_EXCHANGE}' END"


def is_well_formed(code: str) -> str:
    """Check whether the code is exactly six ASCII digits. Evaluates to false for null."""
    return rf"coalesce({code} RLIKE r'\A[0-9]{{{CODE_LENGTH}}}\z', false)"
