"""Per-run configuration."""

from __future__ import annotations

import logging
import re
from dataclasses import dataclass
from datetime import date

from formloom.errors import CheckFailed

log = logging.getLogger("formloom")


@dataclass(frozen=True)
class RunSettings:
    """Parameters of a run. ``run_date`` is used instead of the system clock, so that runs are reproducible.

    ``site`` prefixes new study IDs. ``mode`` distinguishes production exports from test exports in the
    output folder name. A ``strict`` run raises on a failed check instead of logging it.
    ``system_prefix`` is prepended to the event, instrument and instance headers of the import files, for
    data capture systems that prefix their system columns.
    """

    site: int = 4100
    run_date: date = date(2026, 2, 21)
    mode: str = "prod"
    strict: bool = False
    biobank_name: str = "Registry Biobank"
    biobank_link: str = "https://biobank.example/"
    system_prefix: str = ""

    def __post_init__(self) -> None:
        if not 0 <= self.site < 10**18:
            raise ValueError(
                f"site must be a number of 1 to 18 digits, not {self.site}"
            )
        if not re.fullmatch(r"[A-Za-z0-9_]+", self.mode):
            raise ValueError(f"mode must be a single word, not {self.mode!r}")

    @property
    def run_name(self) -> str:
        return f"{self.run_date:%Y%m%d}-{self.mode}"

    def check(self, count: int, description: str) -> None:
        """Log a warning if ``count`` is nonzero, or raise ``CheckFailed`` instead in strict mode."""
        if count and self.strict:
            raise CheckFailed(f"{count} {description}")
        if count:
            log.warning("%d %s", count, description)
