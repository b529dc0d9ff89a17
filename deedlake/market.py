"""Business rules: sale criteria, market definitions and reporting periods."""

from dataclasses import dataclass
from datetime import date, datetime
from typing import NamedTuple, Self

# Jobs never read the system clock. They default to this run time, so results are reproducible.
DEFAULT_RUN_TIME = datetime(2026, 1, 15, 6, 0)


@dataclass(frozen=True)
class SaleRules:
    """Sale criteria for source lines. Area bounds are inclusive; the price floor is exclusive."""

    property_type: str = "Appartement"
    nature: str = "Vente"
    min_area: float = 9
    max_area: float = 500
    price_floor: float = 10_000


APARTMENT_SALES = SaleRules()


@dataclass(frozen=True)
class Market:
    """A city's property market.

    All ``departments`` are ingested. The first one that has data is analysed, with its sales
    filtered to ``postal_codes``.
    """

    departments: tuple[str, ...]
    postal_codes: tuple[str, ...]
    rules: SaleRules = APARTMENT_SALES

    @classmethod
    def from_dict(cls, fields: dict) -> Self:
        """Build a market from the output of ``dataclasses.asdict``."""
        rules = SaleRules(**fields["rules"])
        return cls(tuple(fields["departments"]), tuple(fields["postal_codes"]), rules)


# The twenty districts of Paris; the sixteenth has a second postal code.
PARIS = Market(
    departments=("75", "92"),
    postal_codes=(*(str(code) for code in range(75001, 75021)), "75116"),
)


class Period(NamedTuple):
    """The calendar month under which a run stores its results."""

    year: int
    month: int

    @classmethod
    def of(cls, run_date: date) -> "Period":
        return cls(run_date.year, run_date.month)

    @property
    def previous(self) -> "Period":
        year, month = divmod(self.year * 12 + self.month - 2, 12)
        return Period(year, month + 1)

    def __str__(self) -> str:
        return f"{self.year}-{self.month:02d}"
