"""Business lookups: flavors, payment fees, shift hours and the holiday calendar.

Each is a literal expression or a small DataFrame of fixed size, so joins against
them are broadcast without any size risk.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Flavor names in product-id order: products 1-5 are the first flavor, 6-10 the second, and so on.
FLAVORS = [
    "Vainilla", "Chocolate", "Fresa", "Mango", "Limón", "Pistache", "Nuez", "Cajeta",
    "Guanábana", "Mamey", "Tamarindo", "Coco", "Frambuesa", "Elote", "Tequila",
]
PRODUCTS_PER_FLAVOR = 5

# Card and QR fee rates per payment method; any other method pays no fee.
FEE_RATES = {"Tarjeta débito": 0.015, "Tarjeta crédito": 0.030, "QR": 0.010}

# Shift hours as [start, end); a shift not listed here covers [0, 8).
SHIFT_HOURS = {"Matutino": (8, 14), "Vespertino": (14, 20), "Nocturno": (20, 24)}
OTHER_SHIFT_HOURS = (0, 8)

# Recurring holidays by month-day.
RECURRING_HOLIDAYS = {
    "01-01": "Año Nuevo",
    "02-05": "Día de la Constitución",
    "03-21": "Natalicio de Juárez",
    "04-30": "Día del Niño",
    "05-01": "Día del Trabajo",
    "05-10": "Día de las Madres",
    "05-15": "Día del Maestro",
    "09-15": "Víspera de Independencia",
    "09-16": "Día de Independencia",
    "10-31": "Halloween",
    "11-01": "Día de Muertos",
    "11-02": "Día de Muertos",
    "11-20": "Revolución Mexicana",
    "12-12": "Virgen de Guadalupe",
    "12-24": "Nochebuena",
    "12-25": "Navidad",
    "12-31": "Fin de Año",
}

# Dated holidays: Holy Week, Monday to Friday of the week starting on each date.
HOLY_WEEK_NAME = "Semana Santa"
HOLY_WEEK_MONDAYS = ["2021-03-29", "2022-04-11", "2023-04-03", "2024-03-25"]


def flavor_of_product(product_id: Column, flavors: list[str] | None = None, per_flavor: int = PRODUCTS_PER_FLAVOR) -> Column:
    """Flavor name at position (product_id - 1) div per_flavor; null when out of range."""
    names = flavors or FLAVORS
    arr = F.array(*[F.lit(n) for n in names])
    idx = F.floor((product_id - 1) / per_flavor)
    in_range = (product_id >= 1) & (product_id <= len(names) * per_flavor)
    return F.when(in_range, F.element_at(arr, (idx + 1).cast("int")))


def fee_rate(method: Column, rates: dict[str, float] | None = None) -> Column:
    """Fee rate of a payment method by exact text, 0.0 for any other value."""
    table = rates or FEE_RATES
    m = F.create_map(*[x for k, v in table.items() for x in (F.lit(k), F.lit(float(v)))])
    return F.coalesce(F.try_element_at(m, method), F.lit(0.0))


def shift_bounds(shift: Column, hours: dict[str, tuple[int, int]] | None = None,
                 other: tuple[int, int] = OTHER_SHIFT_HOURS) -> tuple[Column, Column]:
    """Start and end hour of a shift by exact name; other names get ``other``."""
    table = hours or SHIFT_HOURS
    starts = F.create_map(*[x for k, (s, _) in table.items() for x in (F.lit(k), F.lit(s))])
    ends = F.create_map(*[x for k, (_, e) in table.items() for x in (F.lit(k), F.lit(e))])
    start = F.coalesce(F.try_element_at(starts, shift), F.lit(other[0]))
    end = F.coalesce(F.try_element_at(ends, shift), F.lit(other[1]))
    return start.cast("int"), end.cast("int")
