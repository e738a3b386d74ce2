"""Product report configuration: report date, channels and analysis periods."""

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta


@dataclass(frozen=True)
class ReportSettings:
    """Parameters for the warehouse analyses. Jobs never read the system clock, so results are reproducible.

    Attributes:
        report_date: Selects the current monthly and weekly snapshots. Later rows are not filtered out.
        channels: Apps whose users are analysed, matched case-insensitively.
        comparison_channels: Additional apps included in sign-up comparisons.
        connection_type: Connection type that qualifies a user as a channel member.
        analysis_start: Start date for counting activity and conversions.
        behavior_start: Start date for counting segment activity in retention comparisons.
        upgrade_base_month: Baseline snapshot month for measuring upgrades.
        upgrade_lookback_start: Start of the activity window for upgrade attribution, which ends at the base month.
        activation_days: Number of days after connecting within which a first action counts as activation.
        retention_weeks: Weeks after connecting at which retention is measured.
    """

    report_date: date = date(2026, 4, 28)
    channels: tuple[str, ...] = ("alpha", "beta")
    comparison_channels: tuple[str, ...] = ("gamma",)
    connection_type: str = "oauth2"
    analysis_start: date = date(2025, 12, 1)
    behavior_start: date = date(2026, 1, 1)
    upgrade_base_month: date = date(2026, 1, 1)
    upgrade_lookback_start: date = date(2025, 10, 1)
    activation_days: int = 30
    retention_weeks: tuple[int, ...] = (0, 1, 2, 4, 8, 12)

    def __post_init__(self) -> None:
        if not self.channels or not self.retention_weeks:
            raise ValueError(
                "A report needs at least one channel and one retention week"
            )
        object.__setattr__(
            self, "channels", tuple(sorted({name.lower() for name in self.channels}))
        )
        object.__setattr__(
            self, "retention_weeks", tuple(sorted(set(self.retention_weeks)))
        )

    @property
    def current_month(self) -> date:
        """The first day of the report date's month."""
        return self.report_date.replace(day=1)

    @property
    def current_week(self) -> date:
        """The Sunday on or before the report date."""
        return self.report_date - timedelta(days=self.report_date.isoweekday() % 7)

    @property
    def closing_time(self) -> datetime:
        """The end of the report date (00:00 on the following day)."""
        return datetime.combine(self.report_date + timedelta(days=1), time())


DEFAULT_SETTINGS = ReportSettings()
