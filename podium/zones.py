"""Zone layout of the lake: one root, one folder per zone and table."""

from __future__ import annotations

from dataclasses import dataclass

LANDING, BRONZE, SILVER, GOLD = "landing", "bronze", "silver", "gold"


@dataclass(frozen=True)
class Zones:
    """All zone paths derive from one configurable root."""

    root: str

    def path(self, zone: str, table: str) -> str:
        return f"{self.root.rstrip('/')}/{zone}/{table}"

    def landing(self, table: str) -> str:
        return self.path(LANDING, table)

    def bronze(self, table: str) -> str:
        return self.path(BRONZE, table)

    def silver(self, table: str) -> str:
        return self.path(SILVER, table)

    def gold(self, table: str) -> str:
        return self.path(GOLD, table)

    def quarantine(self, table: str) -> str:
        return self.path("quarantine", table)
