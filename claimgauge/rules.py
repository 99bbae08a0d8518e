"""Business rules for claim eligibility and slice assignment."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class RegionGroup:
    """A group of regions and the lowercase address substrings that match it (``%`` is a wildcard)."""

    code: int
    title: str
    address_fragments: tuple[str, ...] = ()


@dataclass(frozen=True)
class PriceTier:
    """A price tier and the titles of the price clusters that map to it."""

    name: str
    cluster_titles: tuple[str, ...]


@dataclass(frozen=True)
class Chain:
    """A clinic that is rated per price list, with an optional fallback tier for its unrated price lists."""

    clinic_id: int
    unrated_tier: str | None = None


# Region groups in address matching order; the last one is the fallback for unmatched addresses.
REGION_GROUPS = (
    RegionGroup(1, "Москва и область", ("москва", "московская обл", "мо,", "мо ")),
    RegionGroup(
        2,
        "Санкт-Петербург и область",
        ("санкт-п", "санкт п", " спб", "ленинградская обл"),
    ),
    RegionGroup(
        3,
        "Регионы-миллионники",
        (
            "новосибирск",
            "свердловская",
            "екатеринбург",
            "татарстан",
            "нижегородская",
            "нижний%новгород",
            "челябинск",
            "самар",
            "башкортостан",
            "ростов",
            "омск",
            "красноярск",
            "воронеж",
            "перм",
            "волгоград",
        ),
    ),
    RegionGroup(4, "Регионы"),
)

# Price tiers in ascending price order. The spelling matches the published tables.
PRICE_TIERS = (
    PriceTier("econom", ("Эконом", "Эконом+")),
    PriceTier("standart", ("Стандарт", "Стандарт+")),
    PriceTier("vip", ("VIP", "VIP+", "Супер VIP")),
)


@dataclass(frozen=True)
class Rules:
    """Insurer-specific business rules. Override fields to run the same jobs on another book of business."""

    # Business for which the insurer retains the risk.
    accounting_types: tuple[str, ...] = ("fronting_risk",)
    contract_types: tuple[str, ...] = ("fronting_mixed", "fronting_risk")

    region_groups: tuple[RegionGroup, ...] = REGION_GROUPS

    price_tiers: tuple[PriceTier, ...] = PRICE_TIERS
    unrated_tier: str = "econom"
    chains: tuple[Chain, ...] = (Chain(409, "standart"), Chain(443))

    # Outpatient records under this service tree node are reported as a separate service type.
    laboratory_node: int = 353
    outpatient_type_id: int = 1
    laboratory_type_id: int = 0
    laboratory_type: str = "Лаборатория"

    # Lower bounds of age bands 1 and 2; band 0 covers all younger ages.
    age_band_starts: tuple[int, ...] = (18, 49)
