"""Per-institution and per-run configuration, including the definition of "home" and the run timestamp."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, datetime
from typing import NamedTuple

from campusmeter.operators.calendars import Calendar, Grain

EXTERNAL = "External"
OTHER = "Other"
UNKNOWN = "Unknown"

# The units that usage is reported under, in report column order.
FACULTIES = (
    "ABP",
    EXTERNAL,
    "FBE",
    "FoA",
    "FoS",
    "MDHS",
    "MGSE",
    "MLS",
    "MSE",
    OTHER,
    UNKNOWN,
    "VAS",
    "VCAMCM",
)

# The university's own units, excluding the External and Unknown catch-all categories.
NAMED_FACULTIES = tuple(
    faculty for faculty in FACULTIES if faculty not in (EXTERNAL, UNKNOWN)
)


class MissingStartDateError(ValueError):
    """Raised when a daily report has neither a stored date to resume from nor a configured start date."""


class Product(NamedTuple):
    """A storage product that the reports cover."""

    code: int
    family: str
    name: str


@dataclass(frozen=True)
class Settings:
    """Parameters shared by all jobs. No job reads the system clock, so runs are reproducible."""

    # Source extraction timestamp. Reports cover complete periods before this date.
    now: datetime = datetime(2018, 7, 1, 6)
    # Start date of the daily reports. A non-empty table resumes from its latest date instead.
    start: date | None = date(2016, 7, 1)
    # Start date of the quarterly and yearly reports.
    history_start: date = date(2012, 1, 1)
    # Number of days before today to recompute even if they are already stored.
    rebuild_days: int = 0

    # Case-insensitive substring matching the organisations and addresses of the university and its affiliates.
    home_marker: str = "home"
    # Case-sensitive substring matching the university's own email addresses.
    own_address_marker: str = "unihome"
    home_cells: tuple[str, ...] = (
        "cloud!home1",
        "cloud!home2",
        "cloud!home3",
        "cloud!private",
    )
    private_cell: str = "cloud!private"
    # Whether a disabled project's quota counts as granted, and the default for projects without a quota.
    disabled_quota_counts: bool = True
    missing_quota_vcpus: int = 0
    # Tie-breaker for a person in several faculties when the research code does not determine one.
    preferred_faculty: str = "MDHS"

    home_institution: int = 2
    custodian_role: int = 293
    # By default, readings are attributed to the request whose ID equals the collection ID, usually the
    # collection's first request. Enable this to use the collection's latest home request instead.
    readings_follow_latest_request: bool = False
    # Effective date for undated ledger entries: the day the ledger started recording dates.
    undated_grant_day: date = date(2014, 11, 14)
    products: tuple[Product, ...] = (
        Product(1, "computational", "computational"),
        Product(4, "market", "market"),
        Product(10, "vault", "vault"),
        Product(23, "market", "market.mediaflux"),
        Product(24, "market", "market.gluster"),
    )

    # Case-insensitive substrings matching the names of the older cluster's home and collaborative projects.
    cluster_project_markers: tuple[str, ...] = ("home", "col")
    # On the newer cluster, accounts with this prefix are course accounts attributed to ``course_faculty``.
    course_account_prefix: str = "comp"
    course_faculty: str = "MSE"

    @property
    def today(self) -> date:
        return self.now.date()

    @property
    def days(self) -> Calendar:
        """The days from ``start`` through yesterday."""
        if self.start is None:
            raise MissingStartDateError(
                "a daily report with no stored day to resume from needs a start date"
            )
        return Calendar.within(Grain.DAY, self.start, self.today)

    @property
    def quarters(self) -> Calendar:
        """The complete quarters since ``history_start``."""
        return Calendar.within(Grain.QUARTER, self.history_start, self.today)

    @property
    def years(self) -> Calendar:
        """The years since ``history_start``, including the current year."""
        return Calendar(Grain.YEAR, self.history_start.year, self.today.year)

    @property
    def product_codes(self) -> list[int]:
        return [product.code for product in self.products]

    @property
    def families(self) -> list[str]:
        return list(dict.fromkeys(product.family for product in self.products))

    def on(self, run_date: date) -> Settings:
        """Return a copy of these settings for ``run_date``, keeping the time of day."""
        return replace(self, now=datetime.combine(run_date, self.now.time()))


DEFAULTS = Settings()
