"""Parameters of a delivery-summary run, with defaults and validation.

One frozen object carries everything that varies between runs: the date range, an
optional country, the case factor, the delivery-type categories and the dedup policy.
Validation happens here, before any data is read.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from cargotally.functions.codes import BONUS_TYPES, ROUTINE_TYPES, UNIT_CODES
from cargotally.functions.dates import parse_bound
from cargotally.schema import RAW_COLUMNS

DEFAULT_START = _dt.date(2025, 1, 1)
DEFAULT_END = _dt.date(2025, 12, 31)
DEFAULT_CS_FACTOR = 20
BASE_UNIT = "ST"

# Columns a line must have to be kept, and the default duplicate key.
REQUIRED_COLUMNS = ("fecha_proceso", "pais", "material", "cantidad", "transporte", "ruta")
DEFAULT_DEDUP_KEYS = ("fecha_proceso", "pais", "material", "tipo_entrega", "transporte", "ruta", "cantidad")
# Among rows sharing a key, the survivor has the lowest price, then the lowest unit.
SURVIVOR_PRIORITY = ("precio", "unidad")

KNOWN_ENVIRONMENTS = ("prod", "develop")


@dataclass(frozen=True)
class DeliveryRules:
    """Resolved parameters of one run; build with :meth:`resolve` to validate raw input."""

    start_date: _dt.date = DEFAULT_START
    end_date: _dt.date = DEFAULT_END
    country: str | None = None
    cs_to_st_factor: int = DEFAULT_CS_FACTOR
    routine_types: tuple[str, ...] = ROUTINE_TYPES
    bonus_types: tuple[str, ...] = BONUS_TYPES
    drop_duplicates: bool = True
    dedup_keys: tuple[str, ...] = DEFAULT_DEDUP_KEYS
    required_columns: tuple[str, ...] = REQUIRED_COLUMNS
    valid_units: tuple[str, ...] = UNIT_CODES
    base_unit: str = BASE_UNIT
    extra: dict = field(default_factory=dict, compare=False)

    @classmethod
    def resolve(
        cls,
        start_date: str | _dt.date | None = None,
        end_date: str | _dt.date | None = None,
        country: str | None = None,
        cs_to_st_factor: int | None = None,
        routine_types: Iterable[str] | None = None,
        bonus_types: Iterable[str] | None = None,
        dedup_keys: Iterable[str] | None = None,
        drop_duplicates: bool | None = None,
        required_columns: Iterable[str] | None = None,
        valid_units: Iterable[str] | None = None,
        base_unit: str | None = None,
    ) -> "DeliveryRules":
        """Apply defaults to missing values and reject malformed ones with ``ValueError``.

        Bounds accept ``yyyy-MM-dd`` or ``yyyyMMdd``; an empty country means all; a
        reversed range, any factor and overlapping or empty type lists are accepted.
        """
        start = DEFAULT_START if start_date is None else parse_bound(start_date)
        end = DEFAULT_END if end_date is None else parse_bound(end_date)
        keys = DEFAULT_DEDUP_KEYS if dedup_keys is None else tuple(dedup_keys)
        required = REQUIRED_COLUMNS if required_columns is None else tuple(required_columns)
        bad = [k for k in (*keys, *required) if k not in RAW_COLUMNS]
        if bad:
            raise ValueError(f"unknown column(s): {bad}")
        return cls(
            start_date=start,
            end_date=end,
            country=None if country in (None, "") else country,
            cs_to_st_factor=DEFAULT_CS_FACTOR if cs_to_st_factor is None else int(cs_to_st_factor),
            routine_types=ROUTINE_TYPES if routine_types is None else tuple(routine_types),
            bonus_types=BONUS_TYPES if bonus_types is None else tuple(bonus_types),
            drop_duplicates=True if drop_duplicates is None else bool(drop_duplicates),
            dedup_keys=keys,
            required_columns=required,
            valid_units=UNIT_CODES if valid_units is None else tuple(valid_units),
            base_unit=BASE_UNIT if base_unit is None else base_unit,
        )

    @classmethod
    def from_layers(cls, *layers: Mapping[str, object]) -> "DeliveryRules":
        """Rules from layers of :meth:`resolve`'s arguments, such as those of an environment and of
        a command line.

        A later layer overrides earlier ones setting by setting, lists as a whole; None and empty
        text override nothing.  Unknown settings raise ``ValueError``.
        """
        merged = {name: value for layer in layers for name, value in layer.items() if value is not None and value != ""}
        settings = set(cls.__dataclass_fields__) - {"extra"}
        unknown = sorted({name for layer in layers for name in layer} - settings)
        if unknown:
            raise ValueError(f"unknown setting(s): {unknown}")
        return cls.resolve(**merged)

    @property
    def categories(self) -> dict[str, tuple[str, ...]]:
        """Output column per delivery-type category."""
        return {"unidades_rutina": self.routine_types, "unidades_bonificacion": self.bonus_types}

    @property
    def unit_factors(self) -> dict[str, int]:
        """Single units per unit code; ``base_unit`` only labels the result."""
        return {"CS": self.cs_to_st_factor, "ST": 1}

    def with_range(self, start: str | _dt.date, end: str | _dt.date) -> "DeliveryRules":
        return _replace(self, start_date=parse_bound(start), end_date=parse_bound(end))

    def with_country(self, country: str | None) -> "DeliveryRules":
        return _replace(self, country=None if country in (None, "") else country)


def _replace(rules: DeliveryRules, **changes) -> DeliveryRules:
    from dataclasses import replace

    return replace(rules, **changes)


def months_of(year: int) -> Sequence[tuple[_dt.date, _dt.date]]:
    """The calendar months of a year as inclusive (first day, last day) pairs."""
    out = []
    for m in range(1, 13):
        first = _dt.date(year, m, 1)
        nxt = _dt.date(year + (m == 12), m % 12 + 1, 1)
        out.append((first, nxt - _dt.timedelta(days=1)))
    return out
