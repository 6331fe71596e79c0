"""Small synthetic input tables that cover edge cases in the source data.

They contain nulls and NaN, duplicate rows and keys, boundary values, all-null columns and skewed
keys: one firm, item, user and IP address each account for about a third of their table's rows.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa

from tabflow.plans.firms import tables as firms
from tabflow.plans.passengers import tables as passengers
from tabflow.plans.screenings import tables as screenings
from tabflow.plans.shop import actions as shop
from tests.support import NAN, save_table

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
_LARGE_ID_BASE = 2**53
_START = datetime(2025, 3, 3)

NAMES = [
    "Doe, Mr. Al",
    "Doe, Mlle. Ann",
    'Doe, Mrs. "Bee" (born Roe)',
    "van St. Doe, Dr. Lee",
    "Doe,\N{NO-BREAK SPACE}Mr. Sam",
    "Doe, mr. Kim",
    "  Doe,  Master.  Jo ",
    "Doe\\, Ms. Back\\",
    'Doe \\" Mme. Quote',
    "Doe,\nRev. Line\r\nbreak\rand Sir. more\n",
    "Döe, Señor. Ü",
    "NA",
    "null",
    '"',
    '""',
    " ",
    "",
    "#Doe, Miss. " + "long " * 3000,
]
TAP_SCHEMA = (
    "tap_id bigint, ip bigint, app int, device int, os int, channel int, tapped_at timestamp_ntz, "
    "attributed int"
)


def arrow_table(schema: str, records: list[tuple]) -> pa.Table:
    fields = [
        (name, _ARROW_TYPES[dtype])
        for name, dtype in map(str.split, schema.split(", "))
    ]
    names = [name for name, _ in fields]
    return pa.Table.from_pylist(
        [dict(zip(names, r, strict=True)) for r in records], pa.schema(fields)
    )


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    tables = {
        **_generate_firms(rng),
        **_generate_passengers(rng),
        **_generate_screenings(rng),
        "shop_actions": (shop.SCHEMA, shop_actions(rng)),
        "ad_taps": (TAP_SCHEMA, _generate_taps(rng)),
    }
    for name, (schema, records) in tables.items():
        rng.shuffle(records)
        save_table(output_dir, name, arrow_table(schema, records))
    return str(output_dir)


def shop_actions(rng: random.Random, n: int = 1500) -> list[tuple]:
    actions = []
    for i in range(n):
        action_type = rng.choice(["view"] * 6 + ["buy"] * 4 + ["cart", "View", "buy "])
        event_time = _START + timedelta(
            days=rng.choice([0, 0, 1, 9]), seconds=rng.choice([0, 43_200, 86_399])
        )
        item_id = _sample_skewed_id(rng, 150, also=None)
        category = None if item_id is None or rng.random() < 0.05 else item_id % 4
        order_id = (
            _sample_skewed_id(rng, 60, also=None)
            if action_type.startswith("buy")
            else None
        )
        logged_at = event_time + timedelta(days=rng.choice([-1, 0, 0, 5]))
        user_id = _sample_skewed_id(rng, 30, also=None)
        actions.append(
            (
                _LARGE_ID_BASE + i,
                user_id,
                item_id,
                category,
                action_type,
                order_id,
                event_time,
                logged_at,
            )
        )
    return actions + rng.choices(actions, k=n // 10)


def _sample_skewed_id(
    rng: random.Random, n_ids: int, also: int | None = _LARGE_ID_BASE
) -> int | None:
    """Sample one of ``n_ids`` IDs that are large enough to collide when cast to double.

    The first ID is a hot key, returned about a third of the time. ``also`` is returned 3% of the time.
    """
    u = rng.random()
    return (
        also
        if u < 0.03
        else _LARGE_ID_BASE if u < 0.36 else _LARGE_ID_BASE + rng.randrange(n_ids)
    )


def _generate_firms(rng: random.Random) -> dict:
    def sample_attributes() -> list:
        values_by_type = {
            "int": [None, 0, 1, 2, -7],
            "double": [None, NAN, 0.0, 0.25, 0.25, rng.random()],
        }
        return [
            rng.choice(values_by_type[dtype])
            for dtype in firms.ATTRIBUTE_TYPES.values()
        ]

    datasets = [
        (
            firms.TRAIN,
            [
                (3 * i, _sample_skewed_id(rng, 50), rng.choice([0, 0, 0, 1, 1, None]))
                for i in range(93)
            ],
        ),
        (firms.EVAL, [(2 * i, _sample_skewed_id(rng, 80)) for i in range(60)]),
        (
            firms.REGISTER,
            [
                (5 * i, _sample_skewed_id(rng, 70), *sample_attributes())
                for i in range(120)
            ],
        ),
    ]
    return {
        source.name: (f"row_no bigint, {source.schema}", records)
        for source, records in datasets
    }


def _generate_passengers(rng: random.Random) -> dict:
    def sample_attributes(index: int) -> tuple:
        return (
            rng.choice([1, 2, 3]),
            NAMES[index % len(NAMES)],
            rng.choice(["female", "male"] * 6 + ["Male", "female ", ""]),
            rng.choice(
                [None, NAN, 0.4, 16.0, 16.5, 17.0, 32.0, 48.9, 64.0, 65.0, 80.0]
            ),
            rng.choice([0, 0, 1, 8]),
            rng.choice([0, 0, 2]),
            rng.choice([None, "", "A/5 21", "N/A", " 7 "]),
            rng.choice(
                [
                    None,
                    NAN,
                    0.0,
                    7.91,
                    7.92,
                    14.454,
                    14.4542,
                    31.0,
                    1e-7,
                    512 * rng.random(),
                ]
            ),
            None,
            rng.choice(["S", "C", "Q", None] * 4 + ["", "s"]),
        )

    train = [
        (_LARGE_ID_BASE + i, rng.randrange(2), *sample_attributes(i)) for i in range(62)
    ]
    test = [(_LARGE_ID_BASE + 2 * i, *sample_attributes(i)) for i in range(40)]
    return {
        passengers.TRAIN.name: (passengers.TRAIN.schema, train),
        passengers.TEST.name: (passengers.TEST.schema, test),
    }


def _generate_screenings(rng: random.Random) -> dict:
    def sample_features(genotypes: list, last_value: float | None) -> list:
        codes = [rng.choice([None, NAN, *genotypes]) for _ in screenings.GENOTYPES]
        return [
            *codes,
            *(rng.choice([None, NAN, 0.0, -999.0, rng.gauss(5, 2)]) for _ in range(10)),
            last_value,
        ]

    train = [
        (
            _LARGE_ID_BASE + i,
            *sample_features([1.0, 2.0], rng.choice([None, NAN])),
            i % 3 // 2,
        )
        for i in range(43)
    ]
    train += [(-1, *[None] * 20, 1), (0, *train[0][1:])]
    test = [
        (_LARGE_ID_BASE + i, *sample_features([1.0, 3.0], 1.5 if i else None))
        for i in range(12)
    ]
    return {
        screenings.TRAIN.name: (screenings.TRAIN.schema, train),
        screenings.TEST.name: (screenings.TEST.schema, test),
    }


def _generate_taps(rng: random.Random) -> list[tuple]:
    def sample_category_codes() -> list:
        return [rng.choice([None, 1, 1, 2, 3]) for _ in range(3)]

    return [
        (
            _LARGE_ID_BASE + i,
            _sample_skewed_id(rng, 60),
            rng.choice([1, 1, 2, 3, rng.randrange(99)]),
            *sample_category_codes(),
            _START + timedelta(hours=rng.randrange(72)),
            int(rng.random() < 0.2 and i > 45),
        )
        for i in range(203)
    ]
