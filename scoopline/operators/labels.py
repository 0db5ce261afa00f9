"""Labels of the customer table in their official spellings."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoopline.functions.lookups import FLAVORS

# The shop's official labels.
CUSTOMER_LABELS = {
    "business_type": ["Familiar", "Corporativo", "Revendedor", "Cafetería", "Restaurante", "Particular"],
    "segment": ["VIP", "Frecuente", "Ocasional", "Nuevo"],
    "purchase_frequency": ["Semanal", "Quincenal", "Mensual", "Esporádico"],
    "favorite_flavor": FLAVORS,
}

# Lower-case letters of the Latin script that are a plain letter with accents, and that letter.
_ACCENTED = {c: unicodedata.normalize("NFD", c)[0] for c in map(chr, [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)])
             if c.islower() and unicodedata.decomposition(c)[:1].isalnum()}


def folded(label: Column) -> Column:
    """``label`` without outer white space, case and accents, be they composed or combining characters."""
    trimmed = F.regexp_replace(label, r"(?U)^\s+|\s+$", "")
    plain = F.translate(F.lower(trimmed), "".join(_ACCENTED), "".join(_ACCENTED.values()))
    return F.regexp_replace(plain, r"\p{Mn}+", "")


def official_label(label: Column, labels: list[str]) -> Column:
    """The one of ``labels``, in composed characters, that equals ``label`` once both are folded; null if there is none."""
    def plain(text: str) -> str:
        return "".join(c for c in unicodedata.normalize("NFD", text.lower()) if not unicodedata.combining(c))

    known = F.create_map(*[F.lit(x) for text in labels for x in (plain(text), unicodedata.normalize("NFC", text))])
    return F.try_element_at(known, folded(label))


def standardized_customers(customers: DataFrame) -> DataFrame:
    """Customers with official labels, and in ``rejected`` the columns whose label matches none.

    A null, blank or rejected label is null in the result.
    """
    found = {c: official_label(F.col(c), labels) for c, labels in CUSTOMER_LABELS.items()}
    rejected = F.concat_ws(",", *[F.when(found[c].isNull() & (folded(F.col(c)) != ""), F.lit(c)) for c in CUSTOMER_LABELS])
    return customers.select(
        "customer_id", "name", found["business_type"].alias("business_type"), found["segment"].alias("segment"),
        found["purchase_frequency"].alias("purchase_frequency"), F.col("profile_avg_ticket").cast("double").alias("profile_avg_ticket"),
        found["favorite_flavor"].alias("favorite_flavor"), "location", rejected.alias("rejected"))
