"""Generators for source tables with a high rate of edge cases and invalid values. All data is synthetic."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta
from decimal import Decimal
from random import Random

from claimgauge.months import shift_month
from claimgauge.rules import PRICE_TIERS, REGION_GROUPS

# An ID that cannot be represented exactly as a double.
LARGE_ID = 2**62 + 1

PATIENT_IDS = [0, -5, LARGE_ID, LARGE_ID + 1, *range(1, 40)]
CLINIC_IDS = [409, 409, 409, 443, 443, 0, -1, LARGE_ID, *range(1, 9)]
REGION_TITLES = ["A", "B", "twice", "split", "strange", "groupless", "a", " A", ""]
ADDRESSES = [
    "г. МОСКВА",
    "МО, Химки",
    "г. СПб",
    "СПб, Невский",
    "Нижний\nНовгород",
    "Новгород, Нижний пер.",
    "Томск",
    "Тула",
    "x" * 3000 + " Пермь",
    "",
    None,
]
EDGE_CASE_TEXTS = [
    'say "hi", ok',
    " padded ",
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf\r",
    '""',
    "",
    "Я",
    "😀",
    "ｚ",
    None,
]


def generate_edge_case_history(seed: int) -> dict[str, list]:
    """Generate adjacent, overlapping and inverted cover periods, and edits with ties, nulls and unknown IDs."""
    rng = Random(seed)
    clusters = [title for tier in PRICE_TIERS for title in tier.cluster_titles]
    timestamps = [
        datetime(2020, 5, 1),
        datetime(2021, 3, 31, 23, 59),
        datetime(2021, 3, 31, 8),
        datetime(2022, 7, 1),
    ]
    timestamps += [
        datetime(2023, 6, 14, 23, 59),
        datetime(2023, 6, 15),
        datetime(2023, 7, 2, 12),
        None,
    ]

    def pick(*values):
        return rng.choice(values)

    def pick_edit():
        return pick(*timestamps), pick(
            "update", "update", "update", "insert", "delete", None
        )

    def pick_period():
        start = date(2019, 12, 1) + timedelta(rng.randrange(30) * 50)
        end = start + timedelta(pick(-5, 0, 48, 49, 49, 364))
        return pick(*[start] * 9, None), pick(*[end] * 15, None, date(2099, 12, 31))

    def pick_type():
        return pick(*["fronting_risk"] * 6, "other", None)

    def pick_flag():
        return pick(*[False] * 6, True, None)

    def pick_group():
        return pick(*map(str, range(40)), None)

    patients = [*PATIENT_IDS, None]
    holdings = [*range(9), LARGE_ID, None]
    pricelist_edits = [
        (pick(*CLINIC_IDS), pick(0, 1, 2, None), None, *pick_edit(), pick_group(), None)
        for _ in range(25)
    ]
    cluster_edits = [
        (None, None, pick_group(), *pick_edit(), None, pick(*clusters, None))
        for _ in range(25)
    ]
    tables = {
        "cover_periods": [
            (pick(*patients), pick(*holdings), pick_type(), pick_type(), *pick_period())
            for _ in range(170)
        ],
        "patient_edits": [
            (
                pick(*patients),
                *pick_edit(),
                pick(*ADDRESSES),
                pick(0, 1, None),
                _generate_birth_date(rng),
            )
            for _ in range(70)
        ],
        "holding_edits": [
            (
                pick(*holdings),
                *pick_edit(),
                pick_flag(),
                pick_flag(),
                pick("small", "large", None),
            )
            for _ in range(12)
        ],
        "tier_edits": pricelist_edits + cluster_edits,
    }
    return {
        name: [(row_id, *row) for row_id, row in enumerate(rows)]
        for name, rows in tables.items()
    }


def generate_edge_case_tables(seed: int, claim_count: int = 1500) -> dict[str, list]:
    rng = Random(seed)
    registries = [_generate_registry(rng, registry_id) for registry_id in range(150)]
    claims = _generate_claims(rng, claim_count)
    groups = [group.title for group in REGION_GROUPS]
    clusters = [title for tier in PRICE_TIERS for title in tier.cluster_titles]

    def pick(*values):
        return rng.choice(values)

    return {
        "claims": claims,
        "registries": registries,
        "patients": [
            (patient, pick(*ADDRESSES), pick(0, 0, 1, None), _generate_birth_date(rng))
            for patient in PATIENT_IDS[:-2]
        ],
        "companies": [(company, pick(*ADDRESSES)) for company in range(5)],
        "holdings": [
            *[
                (holding, False, False, pick("small", "large"))
                for holding in (0, 1, 2, LARGE_ID)
            ],
            (3, False, False, None),
            (4, False, False, None),
            (5, True, None, "small"),
            (6, None, True, "small"),
            (7, False, None, "small"),
        ],
        "clinic_sites": [
            (site, pick(*CLINIC_IDS, None), pick(*range(9), None)) for site in range(22)
        ],
        "cities": [(city, pick(*range(11), None)) for city in range(8)],
        "regions": [
            (0, "A", groups[0]),
            (1, "B", groups[1]),
            (2, "twice", groups[2]),
            (3, "twice", groups[2]),
            (4, "split", groups[3]),
            (5, "split", groups[0]),
            (6, "split", None),
            (7, "strange", "elsewhere"),
            (8, "groupless", None),
            (9, None, groups[1]),
        ],
        "pricelist_groups": [
            (
                pick(*CLINIC_IDS, 77, None),
                pick(0, 1, 2, None),
                pick(*map(str, range(40)), "", None),
            )
            for _ in range(30)
        ],
        "group_clusters": [
            (pick(*map(str, range(40)), None), pick(*clusters, "vip", None))
            for _ in range(50)
        ],
        "service_tree": [
            (1, [1, 353]),
            (1, [1, 353]),
            (2, [1, 353, None, 2]),
            (2, [9, 2]),
            (3, [1, None, 3, 3]),
            (4, []),
            (5, None),
        ],
        "record_services": [
            (rng.randrange(claim_count + 50), pick(1, 2, 3, 3, 3, 4, 5, 6, None))
            for _ in range(claim_count)
        ],
    }


def _registry_month(registry_id: int) -> date:
    return shift_month(date(2019, 10, 1), registry_id // 3)


def _generate_birth_date(rng: Random) -> date | None:
    age_days = rng.choice(
        [-100, 6569, 6570, 7000, 12000, 17884, 17885, 18300, 45000, None]
    )
    return age_days and date(2023, 7, 15) - timedelta(days=age_days)


def _generate_registry(rng: Random, registry_id: int) -> tuple:
    def pick_timestamp() -> datetime | None:
        if rng.random() < 0.35:
            return None
        month_start = shift_month(
            _registry_month(registry_id), rng.choice([0, 0, 1, 1, 1, 1, 2, 3, 8])
        )
        offset = rng.choice(
            [
                timedelta(0),
                -timedelta(microseconds=1),
                timedelta(days=14),
                timedelta(days=9.5),
            ]
        )
        return datetime.combine(month_start, time()) + offset

    received_at = pick_timestamp()
    return (
        registry_id,
        received_at and received_at.date(),
        pick_timestamp(),
        pick_timestamp(),
    )


def _generate_claims(rng: Random, count: int) -> list[dict]:
    def perturb(default: object, *alternatives: object, rate: float = 0.06) -> object:
        return rng.choice(alternatives) if rng.random() < rate else default

    def pick_amount() -> Decimal:
        return (
            Decimal(
                rng.choice(
                    [0, -5000, 10000, 10000, rng.randrange(10**4), rng.randrange(10**7)]
                )
            )
            / 100
        )

    rows = []
    for record_id in range(count):
        registry_id, clinic_id, loss = (
            rng.randrange(144),
            rng.choice(CLINIC_IDS),
            pick_amount(),
        )
        service_date = _registry_month(registry_id) + timedelta(
            days=rng.choice([0, 0, 13, 14, 15, 27])
        )
        service_type_id = rng.choice([1, 1, 1, 1, 2, 2, 3, None])
        rows.append(
            {
                "record_id": record_id,
                "registry_id": perturb(registry_id, None, LARGE_ID),
                "service_date": perturb(
                    service_date, None, date(2001, 2, 3), date(2033, 12, 31)
                ),
                "patient_id": perturb(rng.choice(PATIENT_IDS), None, 0, rate=0.15),
                "company_id": perturb(rng.randrange(6), None),
                "holding_id": perturb(
                    rng.choice([0, 1, 2, LARGE_ID]), 3, 4, 5, 6, 7, 8, None, rate=0.25
                ),
                "holding_name": perturb("holding", *EDGE_CASE_TEXTS),
                "clinic_id": perturb(clinic_id, None),
                "clinic_title": perturb(
                    f"clinic {clinic_id // 2}", f"CLINIC {clinic_id} ", "", None
                ),
                "pricelist_id": rng.choice([0, 1, 2, 3, None]),
                "program_region": perturb(None, *REGION_TITLES, rate=0.4),
                "service_type_id": service_type_id,
                "service_type": perturb(f"type {service_type_id}", "renamed", None),
                "accounting_type": perturb(
                    "fronting_risk", "Fronting_Risk", "deposit", None
                ),
                "contract_type": perturb(
                    "fronting_mixed", "fronting_risk", "fronting_risk ", None
                ),
                "loss": perturb(loss, None, rate=0.15),
                **{
                    name: perturb(loss, None, pick_amount(), rate=0.2)
                    for name in ("loss_fr", "loss_exp", "loss_fr_exp")
                },
            }
        )
    duplicates = rng.choices(rows, k=count // 10)
    corrections = [
        row | {column: rng.choice(rows)[column]}
        for column in (
            "loss",
            "loss_exp",
            "registry_id",
            "service_date",
            "patient_id",
            "pricelist_id",
            "clinic_id",
        )
        for row in rng.choices(rows, k=count // 50)
    ]
    rows += duplicates + corrections
    rng.shuffle(rows)
    return rows
