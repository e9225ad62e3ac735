"""Column-level building blocks: flag parsing, exact rounding, seeded hashing, text rules."""

from tallyloom.functions.flags import bad_flag, parse_flag
from tallyloom.functions.numeric import scaled_round, seeded_hash
from tallyloom.functions.text import apply_rules, literal_replacement, remove_all

__all__ = [
    "apply_rules",
    "bad_flag",
    "literal_replacement",
    "parse_flag",
    "remove_all",
    "scaled_round",
    "seeded_hash",
]
