"""Rule thresholds, chunk size and output conventions in one frozen object."""

from __future__ import annotations

from dataclasses import dataclass, replace

# Time zone in which detection files show their instants.
DISPLAY_TIME_ZONE = "Asia/Kolkata"

# Rule ids and the action each one asks for.
UPGRADE_RULE = ("PatId1", "UPGRADE")
CHILD_RULE = ("PatId2", "CHILD")
GENDER_GAP_RULE = ("PatId3", "DEI-NEEDED")


@dataclass(frozen=True)
class RuleSettings:
    """Parameters of the chunking and of the three detection rules.

    chunk_size: rows per chunk, in feed order; the last chunk may be short. None when the
        whole feed is one chunk, whose groups can then be of any size.
    merchant_gate: a merchant takes part in the upgrade rule once its running total
        of rows, including the current chunk, is strictly above this.
    top_fraction: share of a merchant's customer groups kept as its top customers.
    bottom_fraction: share of the top customers' importance rows kept as lowest weights.
    pair_min_count, pair_max_avg: a customer/merchant pair is a small-payment pair with
        at least pair_min_count rows whose average amount is strictly below pair_max_avg.
    female_floor: a gender-gap merchant has strictly more distinct female customers
        than this, and strictly fewer female than male customers.
    """

    chunk_size: int | None = 20_000
    merchant_gate: int = 10_000
    top_fraction: float = 0.01
    bottom_fraction: float = 0.01
    pair_min_count: int = 50
    pair_max_avg: float = 30.0
    female_floor: int = 100

    def with_(self, **changes) -> "RuleSettings":
        return replace(self, **changes)


DEFAULT_SETTINGS = RuleSettings()
