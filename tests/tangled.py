"""Generate small random tables of dirty data: nulls, ties, duplicates, orphaned foreign keys and unusual strings.

Values are drawn from small pools so that keys collide and timestamps fall exactly on business rule boundaries. All
text is synthetic.
"""

import random
from datetime import timedelta

from tests.support import AS_OF, DAY, HOUR, MINUTE, at
from vouchline.sources.schemas import INPUT_SCHEMAS

# IDs with underscores let different referrer/applicant pairs collide on the same bonus ID.
PEOPLE = [
    "a",
    "a_b",
    "b",
    "b_c",
    "c",
    "Ñ",
    "z" * 130,
    "😀",
    "￮",
    *(f"p{i}" for i in range(51)),
]
NAMES = ["Ana", "", " Bo ", 'Cy "C", Jr.', "back\\slash", "two\nlines", "李", "\\N"]
EMAILS = [
    "ana@x.io",
    " ANA@x.io ",
    "bo@x.io",
    "bó@x.io",
    "BÓ@x.io",
    "cy@x.io",
    "di@x.io",
    "😀@x.io",
    "",
    " ",
    "@",
]
CODES = [
    *EMAILS,
    "an@x.io",
    "anna@x.io",
    "ba@x.io",
    "cy@x.io\t",
    "yc@x.io",
    "😎@x.io",
    "@@",
    "promo",
]
ZONES = [
    "UTC",
    "America/New_York",
    "Europe/Madrid",
    "Pacific/Kiritimati",
    "Pacific/Pago_Pago",
    "Not/AZone",
    "+02:00",
]
REGIONS = ["north", "south", "east", "West"]
STATES = [
    *["on_time", "achieved"] * 3,
    "expired",
    "clear",
    "obsolete",
    "obsolete ",
    "Achieved",
]
ALERTS = [
    None,
    None,
    "",
    "distance_too_short",
    "gps,duration-too-short",
    "DURATION_TOO_SHORT",
    ' "a",\r\nb\r ',
]
MICROSECOND = timedelta(microseconds=1)
NON_NULL_COLUMNS = {
    "trips": {"sk_journey", "tm_loaded_utc_at"},
    "trip_totals": {"fk_journey_id", "tm_loaded_utc_at"},
    "first_trips": {"sk_journey", "fk_driver_id"},
    "drivers": {"sk_driver", "id_driver"},
    "participants": {
        *(
            "applicant_id",
            "applicant_email",
            "applicant_code",
            "godfather_id",
            "first_do_region_id",
        ),
        *("state", "do_num", "do_strange_num", "created_at_utc", "updated_at_utc"),
    },
    "bonus_requests": set(INPUT_SCHEMAS["bonus_requests"].names)
    - {"amount", "amount_dated_at", "notes", "explanation"},
    "regions": {"sk_region", "id_region"},
    "end_states": {"sk_end_state", "ds_end_state"},
}
TABLES_WITH_DUPLICATES = (
    "trips",
    "trip_totals",
    "first_trips",
    "users",
    "region_config",
    "participants",
)


def generate_dirty_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    pick = rng.choice

    def random_time():
        day = pick(
            [
                at("03-10 02:30"),
                *(AS_OF - days * DAY for days in (0, 1, 2, 4, 5, 7, 9, 10, 16, 23)),
            ]
        )
        hour = day + pick([0, 0, 0, -11, -4, 2, 14]) * HOUR
        return (
            hour + pick([0, 0, 5, 10]) * MINUTE + pick([0, 0, 0, 1, -1]) * MICROSECOND
        )

    def random_delay():
        return (
            pick([0, 1, 1, 6, 48, 96, 200, -100]) * HOUR + pick([0, 0, 1]) * MICROSECOND
        )

    def random_amounts():
        return [pick([0, 20, 50, 50, 2**31 - 1, -5]), pick([0, 20, 20, 30])]

    def random_currency():
        return [
            pick(["EUR", "EUR", "JPY"]),
            pick([100, 100, 1, 0]),
            pick(["T", "T", "T", "", "t" * 256]),
        ]

    def make_trip():
        start = random_time()
        driver_key = pick([1, rng.randrange(-1, 20), rng.randrange(82)])
        dim_keys = [
            pick([1, 2, 2, -1]),
            rng.randrange(9),
            pick([4, 4, 4, 4, 9, 1, 6, -1]),
        ]
        return [
            rng.randrange(500),
            pick(NAMES),
            driver_key,
            *dim_keys,
            start.date(),
            start,
            pick(ALERTS),
            start + random_delay(),
        ]

    def make_participant():
        start, weeks = random_time(), pick([1, 2])
        deadline = pick(
            [random_time(), random_time() + 3 * DAY, start + (7 * weeks + 1) * DAY]
        )
        applicant = [
            pick(PEOPLE[: pick([8, 36, 36])]),
            pick(EMAILS),
            pick(NAMES),
            pick(NAMES),
            start,
            deadline,
            pick(REGIONS),
            pick(ZONES),
        ]
        referral = [
            "agency",
            pick(EMAILS),
            pick(PEOPLE[: pick([5, 40])]),
            pick([-1, 0, 2, 9]),
            pick(STATES),
        ]
        audit_fields = [
            pick([None, None, "paid"]),
            pick([AS_OF, random_time()]),
            pick([AS_OF, random_time()]),
            random_time(),
        ]
        return [
            *applicant,
            *referral,
            weeks,
            pick([0, 1, 3, 20]),
            *random_amounts(),
            *audit_fields,
            pick([0, 1]),
            *random_currency(),
            pick(NAMES),
        ]

    def make_payment(key):
        participant = pick(participants)
        bonus_id = f"{participant[10]}_{participant[0]}{pick(['_referrer', '_referred', 'Xreferred'])}"
        booking_fields = [
            random_time().date() - pick([0, 100]) * DAY,
            pick(NAMES),
            pick(NAMES),
            pick(["referral"] * 4 + ["Referral"]),
        ]
        return [
            key,
            bonus_id,
            pick([*REGIONS, "gone"]),
            "UTC",
            pick(PEOPLE[:6]),
            random_amounts()[0],
            *random_currency(),
            *booking_fields,
            random_time(),
        ]

    def make_price(trip):
        loaded_at = (
            trip[-1] + pick([0, 6, -6, 30]) * HOUR + pick([0, 0, 1, -1]) * MICROSECOND
        )
        return [
            trip[0],
            pick(["meter"] * 6 + ["strange_journey", "Strange_Journey"]),
            loaded_at,
        ]

    def make_user():
        email = pick(EMAILS) if rng.random() < 0.3 else f"{rng.randrange(150)}@y.io"
        return [pick(PEOPLE), email, pick(NAMES), pick(NAMES), pick([1, 2, -1])]

    def make_terms():
        created_at = pick([at("01-01"), at("01-01"), random_time(), AS_OF + DAY])
        return [
            pick([*REGIONS, "NORTH"]),
            pick([1, 3]),
            pick([1, 2]),
            *random_amounts(),
            *random_currency(),
            created_at,
        ]

    trips = [make_trip() for _ in range(900)]
    participants = [make_participant() for _ in range(100)]
    table_rows = {
        "trips": trips,
        "trip_totals": [make_price(pick(trips)) for _ in range(700)],
        "first_trips": [
            [pick(trips)[0], rng.randrange(82), pick([random_time(), at("04-02")])]
            for _ in range(200)
        ],
        "drivers": [
            [key, pick(PEOPLE), pick(NAMES), pick(NAMES), rng.randrange(42)]
            for key in range(80)
        ],
        "users": [make_user() for _ in range(100)],
        "applications": [[key, pick([pick(CODES), pick(EMAILS)])] for key in range(40)],
        "regions": [[key, REGIONS[key % 4], ZONES[key % 7]] for key in range(8)],
        "agencies": [[1, "one"], [2, "two"]],
        "end_states": [[4, "drop off"], [9, "drop off"], [6, "Drop Off"], [1, None]],
        "region_config": [make_terms() for _ in range(20)],
        "participants": participants,
        "bonus_requests": [make_payment(key) for key in rng.sample(range(-5, 100), 50)],
    }
    return {
        table: _make_dirty_rows(table, rows, rng) for table, rows in table_rows.items()
    }


def _make_dirty_rows(table: str, values: list[list], rng: random.Random) -> list[dict]:
    columns = INPUT_SCHEMAS[table].names
    non_null_columns = NON_NULL_COLUMNS.get(table, {columns[0]})
    rows = [
        {
            name: value
            for name, value in zip(columns, row, strict=True)
            if name in non_null_columns or rng.random() > 0.05
        }
        for row in values
    ]
    if table in TABLES_WITH_DUPLICATES:
        rows += rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows
